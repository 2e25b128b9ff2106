"""Graph algorithms over *links*: bipartite ``(node, token)`` edges connecting nodes by token.

Links are never expanded into node pairs, even for a token shared by millions of nodes.
Iterations are materialized to the scratch directory to truncate the query plan.
"""

from collections import defaultdict
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.operators.relational import aggregate, join_null_safe, union_all
from nightledger.operators.skew import HotKeys
from nightledger.session import get_broadcast_threshold, get_hot_group_threshold
from nightledger.storage.scratch import materialize

_REACHED_SCHEMA = "node bigint, hops int, nearest bigint"
_BYTES_PER_SCORE = 16


def get_shared_links(links_df: DataFrame) -> DataFrame:
    """Return the distinct links of multi-node tokens, with the token's smallest node as ``anchor``."""
    tokens_df = aggregate(
        links_df, ["token"], "min(node) AS anchor", "max(node) AS last"
    )
    shared_tokens_df = tokens_df.where("anchor < last").drop("last")
    return materialize(
        join_null_safe(
            links_df.select("node", "token"), shared_tokens_df, ["token"]
        ).distinct()
    )


def components(shared_links_df: DataFrame) -> DataFrame:
    """Compute the connected components of the shared links as ``(node, component)`` rows.

    A component's ID is its smallest node, which has no row of its own. This alternates the
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond", so the number of iterations is logarithmic in the path length.
    """
    edges_df = shared_links_df.where("node > anchor").selectExpr(
        "node", "anchor AS parent"
    )
    while True:
        edges_df = materialize(_small_star(_large_star(edges_df)))
        if _is_star_forest(edges_df):
            return edges_df.withColumnRenamed("parent", "component")


def find_nearest_sources(links_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Return each reachable node's ``nearest`` source (smallest on ties) and distance in ``hops``.

    A breadth-first search with one Spark job per hop is slow on long paths, so small components are
    searched entirely within tasks. Larger ones are expanded with joins, doubling the number of hops
    each iteration. Removing the visited nodes usually splits them into small components.
    """
    frontier_df = materialize(
        sources_df.distinct().selectExpr("node", "0 AS hops", "node AS nearest")
    )
    reached_dfs = [frontier_df]
    for iteration in count(1):
        reached_df, links_df = _search_small_components(
            get_shared_links(links_df), frontier_df
        )
        reached_dfs.append(reached_df)
        if links_df is None:
            break
        for _ in range(2**iteration):
            frontier_df, links_df = _expand_frontier(frontier_df, links_df)
            if frontier_df.isEmpty():
                return union_all(reached_dfs)
            reached_dfs.append(frontier_df)
    return union_all(reached_dfs)


def propagate_scores(links_df: DataFrame, iterations: int, restart: float) -> DataFrame:
    """Compute ``nodes``, ``marks`` and ``score`` per token from distinct links with a ``mark``.

    Node scores start at the node's ``mark``. In each iteration a token's score becomes the mean of
    its nodes' scores, and then a node's score becomes ``restart * mark`` plus ``1 - restart``
    times the mean of its tokens' scores. Only scores are shuffled as long as they are small enough
    to broadcast. IDs are assigned once up front so that each pass joins and groups on integers.
    """
    links_df = materialize(links_df)
    nodes_df = _with_unique_ids(links_df.select("node").distinct(), "node_id")
    tokens_df = _with_unique_ids(
        aggregate(links_df, ["token"], "count(*) AS nodes", "sum(mark) AS marks"),
        "token_id",
    )
    indexed_df = links_df.join(tokens_df, "token").join(nodes_df, "node")
    edges_df = materialize(indexed_df.select("node_id", "token_id", "mark"))
    id_counts = {"node_id": nodes_df.count(), "token_id": tokens_df.count()}

    def aggregate_messages(
        scores_df: DataFrame, source_col: str, target_col: str, score_expr: str
    ) -> DataFrame:
        if id_counts[source_col] * _BYTES_PER_SCORE <= get_broadcast_threshold(
            edges_df.sparkSession
        ):
            messages_df = edges_df.join(F.broadcast(scores_df), source_col)
        else:
            messages_df = join_null_safe(edges_df, scores_df, [source_col])
        return aggregate(messages_df, [target_col], f"{score_expr} AS score")

    node_score_expr = f"{restart}D * max(mark) + (1 - {restart}D) * avg(score)"
    token_scores_df = tokens_df.selectExpr("token_id", "marks / nodes AS score")
    for _ in range(1, iterations):
        node_scores_df = aggregate_messages(
            token_scores_df, "token_id", "node_id", node_score_expr
        )
        token_scores_df = materialize(
            aggregate_messages(node_scores_df, "node_id", "token_id", "avg(score)")
        )
    return tokens_df.join(token_scores_df, "token_id").drop("token_id")


def _with_unique_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique integer ID to each row, materialized so that IDs are stable across reads."""
    return materialize(df.selectExpr("*", f"monotonically_increasing_id() AS {id_col}"))


def _get_min_parents(edges_df: DataFrame, node_alias: str) -> DataFrame:
    return aggregate(edges_df, [f"node AS {node_alias}"], "min(parent) AS least")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Point each edge at its parent's smallest parent. Edges always lead to a smaller node."""
    hot_parents = HotKeys.counted(edges_df, ["parent"])
    joined_df = hot_parents.join(
        edges_df, _get_min_parents(edges_df, "parent"), ["node"], "left"
    )
    return joined_df.selectExpr("node", "coalesce(least, parent) AS parent")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Point each node, and all its other parents, at its smallest parent."""
    joined_df = join_null_safe(edges_df, _get_min_parents(edges_df, "node"), ["node"])
    reparented_df = joined_df.selectExpr(
        "IF(parent = least, node, parent) AS node", "least AS parent"
    )
    return reparented_df.distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether no node has two parents, or both a parent and a child."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, 1, parent, 0) AS (node, parents)"
    )
    degrees_df = aggregate(
        endpoints_df, ["node"], "sum(parents) AS parents", "count(*) AS edges"
    )
    return degrees_df.where("parents > 0 AND edges > 1").isEmpty()


def _expand_frontier(
    frontier_df: DataFrame, links_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Advance one hop, returning the next frontier and the links of nodes outside the current one."""
    joined_df = links_df.join(frontier_df, "node", "left")
    agg_exprs = ("min(hops) AS hops", "min(nearest) AS nearest")
    tokens_df = aggregate(joined_df.where("hops IS NOT NULL"), ["token"], *agg_exprs)
    remaining_df = materialize(joined_df.where("hops IS NULL").select("node", "token"))
    neighbors_df = aggregate(
        join_null_safe(remaining_df, tokens_df, ["token"]), ["node"], *agg_exprs
    )
    return (
        materialize(neighbors_df.selectExpr("node", "hops + 1 AS hops", "nearest")),
        remaining_df,
    )


def _search_small_components(
    shared_links_df: DataFrame, frontier_df: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Return the nodes reached in small components, and the links of reachable large ones or None."""

    def run_bfs(bucket_table: pa.Table) -> pa.Table:
        tokens_by_node = defaultdict(list)
        nodes_by_token = defaultdict(list)
        frontier = {}
        columns = (
            bucket_table[name].to_pylist()
            for name in ("node", "token", "hops", "nearest")
        )
        for node, token, hops, nearest in zip(*columns, strict=True):
            tokens_by_node[node].append(token)
            nodes_by_token[token].append(node)
            if hops is not None:
                frontier[node] = (hops, nearest)
        # Sort by hops and then by source, so that the first visit to a node is optimal.
        queue = sorted((*priority, node) for node, priority in frontier.items())
        visited = set(frontier)
        for hops, nearest, node in queue:
            for token in tokens_by_node[node]:
                unvisited = [
                    neighbor
                    for neighbor in nodes_by_token.pop(token, ())
                    if neighbor not in visited
                ]
                visited.update(unvisited)
                queue.extend((hops + 1, nearest, neighbor) for neighbor in unvisited)
        schema = pa.schema(
            {"node": pa.int64(), "hops": pa.int32(), "nearest": pa.int64()}
        )
        reached_rows = [
            {"node": node, "hops": hops, "nearest": nearest}
            for hops, nearest, node in queue[len(frontier) :]
        ]
        return pa.Table.from_pylist(reached_rows, schema)

    max_links = get_hot_group_threshold(shared_links_df.sparkSession)
    labeled_df = (
        join_null_safe(shared_links_df, components(shared_links_df), ["node"], "left")
        .join(frontier_df, "node", "left")
        .withColumn("component", F.expr("coalesce(component, node)"))
    )
    component_stats_df = aggregate(
        labeled_df,
        ["component"],
        f"count(*) <= {max_links} AS small",
        "count(hops) AS entries",
    )
    active_links_df = materialize(
        join_null_safe(
            labeled_df, component_stats_df.where("entries > 0"), ["component"]
        )
    )
    small_link_count, large_link_count = active_links_df.selectExpr(
        "count_if(small)", "count_if(NOT small)"
    ).first()
    bucket = F.expr(f"pmod(xxhash64(component), {small_link_count // max_links + 1})")
    reached_df = (
        active_links_df.where("small")
        .groupBy(bucket)
        .applyInArrow(run_bfs, _REACHED_SCHEMA)
    )
    return reached_df, (
        active_links_df.where("NOT small").select("node", "token")
        if large_link_count
        else None
    )
