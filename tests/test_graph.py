"""Test graph algorithms against breadth-first search on a long chain, a hub and a random graph."""

from collections import defaultdict
from random import Random

import pytest

from nightledger.operators import graph
from nightledger.session import HOT_GROUP_ROWS_CONF
from tests.support import assert_same_rows, make_df

LINKS_SCHEMA = "node bigint, token string"


@pytest.fixture(scope="module")
def links():
    rng = Random(0)
    chain = rng.sample(range(1000, 1300), 300)
    rows = [
        (node, f"step{n + offset}") for n, node in enumerate(chain) for offset in (0, 1)
    ]
    rows += [(node, "hub") for node in (*range(2000, 2500), chain[0])]
    rows += [(rng.randrange(-40, 40), f"tangle{rng.randrange(70)}") for _ in range(120)]
    return rows + rows[:5]


def distances_from(source, links):
    nodes_by_token = defaultdict(set)
    tokens_by_node = defaultdict(set)
    for node, token in links:
        nodes_by_token[token].add(node)
        tokens_by_node[node].add(token)
    distances, frontier = {}, {source}
    while frontier:
        distances |= dict.fromkeys(frontier, max(distances.values(), default=-1) + 1)
        tokens = {token for node in frontier for token in tokens_by_node[node]}
        frontier = {node for token in tokens for node in nodes_by_token[token]} - set(
            distances
        )
    return distances


def test_component_id_is_minimum_node_id(spark, links):
    expected = {}
    for node in sorted({node for node, _ in links}):
        if node not in expected:
            expected |= dict.fromkeys(distances_from(node, links), node)
    components_df = graph.components(
        graph.get_shared_links(make_df(spark, links, LINKS_SCHEMA))
    )
    assert_same_rows(
        components_df, [pair for pair in expected.items() if pair[0] != pair[1]]
    )


@pytest.mark.parametrize(
    "task_limit", [20_000, 700], ids=["within tasks", "hub by joins"]
)
def test_nearest_source_prefers_fewest_hops_then_lowest_id(spark, links, task_limit):
    session = spark.newSession()
    session.conf.set(HOT_GROUP_ROWS_CONF, task_limit)
    sources = [2400, 2300, -7, 3, 11, 9999]
    expected = {}
    for source in sources:
        for node, hops in distances_from(source, links).items():
            expected[node] = min((hops, source), expected.get(node, (hops, source)))
    assert max(expected.values())[0] == 300
    duplicated_sources_df = make_df(
        session, [(node,) for node in sources * 2], "node bigint"
    )
    nearest_df = graph.find_nearest_sources(
        make_df(session, links, LINKS_SCHEMA), duplicated_sources_df
    )
    assert_same_rows(
        nearest_df, [(node, *nearest) for node, nearest in expected.items()]
    )


def test_propagates_scores_by_averaging(any_spark):
    links = make_df(
        any_spark, [(1, "a", 1), (2, "a", 0), (2, "b", 0)], f"{LINKS_SCHEMA}, mark int"
    )
    seed_score = 0.2 + 0.8 * 0.5
    non_seed_score = 0.8 * 0.25
    assert_same_rows(
        graph.propagate_scores(links, iterations=2, restart=0.2),
        [("a", 2, 1, (seed_score + non_seed_score) / 2), ("b", 1, 0, non_seed_score)],
    )
