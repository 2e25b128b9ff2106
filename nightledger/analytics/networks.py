"""Graph analytics on clients linked by shared identifiers and terminals linked by cards."""

from pyspark.sql import DataFrame

from nightledger.fraud.patterns import DEFAULT_THRESHOLDS, RuleThresholds, probing_hits
from nightledger.operators import graph
from nightledger.operators.relational import aggregate, join_null_safe, semi_join


def find_client_components(clients: DataFrame) -> DataFrame:
    """Return each client's connected component in the graph of shared passports and phones."""
    components = graph.components(
        graph.get_shared_links(_build_identity_edges(clients))
    )
    client_groups = (
        clients.selectExpr("client_id AS node")
        .distinct()
        .join(components, "node", "left")
        .selectExpr("node AS client_id", "coalesce(component, node) AS group_id")
    )
    group_sizes = aggregate(components, ["component AS group_id"], "count(*) AS others")
    return join_null_safe(client_groups, group_sizes, ["group_id"], "left").selectExpr(
        "client_id", "group_id", "coalesce(others, 0) + 1 AS group_size"
    )


def compute_hops_to_blacklist(clients: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Count hops via shared passports or phones to the nearest holder of a blacklisted passport."""
    blacklisted = semi_join(clients, blacklist.select("passport_num")).selectExpr(
        "client_id AS node"
    )
    return graph.find_nearest_sources(
        _build_identity_edges(clients), blacklisted
    ).selectExpr("node AS client_id", "hops", "nearest AS nearest_listed")


def propagate_terminal_risk(
    transactions: DataFrame,
    iterations: int = 10,
    restart_prob: float = 0.15,
    thresholds: RuleThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Propagate risk from cards flagged for amount probing over the card-terminal graph.

    A terminal's score is the mean of its cards' scores. A card's score is ``restart_prob`` times
    its seed value (1 if flagged, else 0) plus ``1 - restart_prob`` times its terminals' mean score.
    """
    rule_inputs = transactions.select(
        "trans_id", "trans_date", "card_num", "oper_result"
    )
    flagged_cards = (
        probing_hits(rule_inputs, thresholds)
        .selectExpr("card_num", "1 AS mark")
        .distinct()
    )
    pairs = transactions.select("card_num", "terminal").dropna().distinct()
    edges = join_null_safe(pairs, flagged_cards, ["card_num"], "left").selectExpr(
        "card_num AS node", "terminal AS token", "coalesce(mark, 0) AS mark"
    )
    scored = graph.propagate_scores(edges, iterations, restart_prob)
    return scored.toDF("terminal", "cards", "marked_cards", "risk")


def _build_identity_edges(clients: DataFrame) -> DataFrame:
    """Link clients to their current and past passports and phones, prefixed to avoid collisions."""
    token_expr = "stack(2, 'passport:' || passport_num, 'phone:' || phone) AS token"
    return clients.selectExpr("client_id AS node", token_expr).where(
        "token IS NOT NULL"
    )
