"""Find runs of consecutive paragraphs that together duplicate enough words of one earlier document.

A document *contains* a run if it has a paragraph from the same cluster for each paragraph in the
run, in any order or position. It then contains every sub-run too, so we only search for the shortest
runs that meet the word threshold, forwards and backwards from each paragraph; these cover all others.
"""

from pyspark.sql import DataFrame

from nightledger.llm.sieve import might_contain
from nightledger.operators.relational import aggregate
from nightledger.operators.skew import HotKeys
from nightledger.storage.scratch import Workspace

_PASSAGE_COLUMNS = ("doc_id", "first_word", "n_words", "source_id")


def find_duplicate_runs(
    work: Workspace, members: DataFrame, hot_clusters: HotKeys, min_words: int
) -> DataFrame:
    """Return ``doc_id``, ``first_word``, ``n_words`` and ``source_id`` of the runs to remove.

    ``members`` holds the materialized paragraphs whose ``cluster`` spans multiple documents, with
    its first document as ``source_id`` and its ``n_rows``. ``hot_clusters`` are the skewed join keys.
    """
    runs = work.store(_find_shortest_runs(members, min_words))
    stats_exprs = "min(doc_id) AS first_id", "count(*) AS n_rows"
    run_groups = aggregate(
        runs,
        ["clusters", "rarest", "not_before"],
        *stats_exprs,
        "max(doc_id) AS last_id",
    )
    run_groups = work.store(
        run_groups.where("not_before < last_id").selectExpr(
            "*", "monotonically_increasing_id() AS kind"
        )
    )
    sources = run_groups.join(
        _find_earlier_source_docs(work, run_groups, members, hot_clusters),
        "kind",
        "left",
    ).selectExpr("clusters", "coalesce(holder_id, first_id) AS source_id")
    multi_paragraph = HotKeys.from_sizes(run_groups, ["clusters"], "n_rows").join(
        runs, sources, ["doc_id"]
    )
    single_paragraph = members.where(f"n_words >= {min_words}")
    return (
        single_paragraph.select(*_PASSAGE_COLUMNS)
        .union(multi_paragraph.select(*_PASSAGE_COLUMNS))
        .where("source_id < doc_id")
    )


def _find_shortest_runs(members: DataFrame, min_words: int) -> DataFrame:
    """Return the shortest multi-paragraph runs, with sorted ``clusters`` and the ``rarest`` one.

    ``not_before`` is a lower bound on the id of any document that contains all the clusters.
    """

    def build_run_expr(order_by: str) -> str:
        frame = f"RANGE BETWEEN CURRENT ROW AND {min_words - 1} FOLLOWING"
        window = f"OVER (PARTITION BY doc_id ORDER BY {order_by} {frame})"
        return f"""struct(
            min(first_word) {window} AS first_word,
            max(end_word) {window} AS end_word,
            int(sum(n_words) {window}) AS n_words,
            sort_array(collect_list(cluster) {window}) AS clusters,
            (min(struct(n_rows, cluster)) {window}).cluster AS rarest,
            max(source_id) {window} AS not_before)"""

    runs_expr = f"array({build_run_expr('first_word')}, {build_run_expr('end_word DESC')}) AS runs"
    return (
        members.selectExpr("*", "first_word + n_words AS end_word")
        .selectExpr("doc_id", runs_expr)
        .selectExpr("doc_id", "inline(runs)")
        .where(
            f"size(clusters) > 1 AND n_words >= {min_words} AND first_word + n_words = end_word"
        )
        .drop("end_word")
        .distinct()
    )


def _find_earlier_source_docs(
    work: Workspace, run_groups: DataFrame, members: DataFrame, hot_clusters: HotKeys
) -> DataFrame:
    """Find the first document (``holder_id``) before ``first_id`` that contains each run ``kind``.

    In such a document the paragraphs are non-adjacent, reordered or a few words shorter. The lookup
    is done once per group of identical runs, among the documents that contain its rarest cluster.
    """
    unresolved = run_groups.where("not_before < first_id")
    exploded = unresolved.selectExpr("kind", "explode(clusters) AS cluster")
    required_counts = work.store(
        aggregate(exploded, ["kind", "cluster"], "count(*) AS needed")
    )
    relevant_members = members.where(might_contain(required_counts, "cluster"))
    counts_by_doc = work.store(
        aggregate(relevant_members, ["cluster", "doc_id"], "count(*) AS held")
    )
    probes = unresolved.selectExpr(
        "kind",
        "rarest AS cluster",
        "not_before",
        "first_id",
        "size(clusters) AS length",
    )
    candidates = (
        hot_clusters.join(counts_by_doc, probes, ["doc_id"])
        .where("not_before <= doc_id AND doc_id < first_id")
        .select("kind", "doc_id", "length")
    )
    joined = candidates.join(required_counts, "kind").join(
        counts_by_doc, ["cluster", "doc_id"]
    )
    match_counts = aggregate(
        joined, ["kind", "doc_id", "length"], "sum(least(needed, held)) AS matched"
    )
    return aggregate(
        match_counts.where("matched = length"), ["kind"], "min(doc_id) AS holder_id"
    )
