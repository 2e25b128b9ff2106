"""Audits of the SCD2 histories: version integrity, drift from the source and attribute changes."""

from pyspark.sql import DataFrame

from nightledger.operators import scd2
from nightledger.operators.relational import aggregate, get_max_row_per_key, union_all
from nightledger.operators.sequences import Sequences
from nightledger.schemas import CHANGE_TIME, DIMENSIONS, Dimension
from nightledger.sources.tables import TableSource


def select_with_feed_and_key(
    df: DataFrame, dimension: Dimension, *columns: str
) -> DataFrame:
    """Select ``feed``, the key as a string and ``columns``, so that dimensions can be unioned."""
    return df.selectExpr(
        f"'{dimension.feed}' AS feed",
        f"CAST({dimension.key} AS STRING) AS business_key",
        *columns,
    )


def find_invalid_history_keys(tables: TableSource) -> DataFrame:
    """Find keys in the four histories that violate the SCD2 invariants.

    A key is invalid if it has overlaps, gaps, null end dates or inverted intervals, or does not
    have exactly one open version.
    """
    keys = ["feed", "business_key"]
    order_by = ["effective_from", "endless", "effective_to"]
    period_columns = (
        "effective_from",
        "effective_to IS NULL AS endless",
        "effective_to",
    )
    versions = union_all(
        select_with_feed_and_key(tables[dimension.table], dimension, *period_columns)
        for dimension in DIMENSIONS
    )

    def with_previous_end(df: DataFrame, window: str) -> DataFrame:
        return df.selectExpr("*", f"lag(effective_to) OVER ({window}) AS previous_end")

    def count_versions_where(condition: str) -> str:
        return f"sum(IF({condition}, copies, 0))"

    periods = aggregate(versions, keys + order_by, "count(*) AS copies")
    duplicate_overlaps_expr = "sum(IF(effective_from <= effective_to, copies - 1, 0))"
    duplicate_gaps_expr = (
        "sum(IF(effective_from > effective_to + INTERVAL 1 SECOND, copies - 1, 0))"
    )
    gaps_expr = "count_if(effective_from > previous_end + INTERVAL 1 SECOND)"
    return aggregate(
        Sequences.measure(versions, keys, order_by).scan(periods, with_previous_end),
        keys,
        "sum(copies) AS versions",
        f"{count_versions_where(scd2.IS_OPEN)} AS open_versions",
        f"{count_versions_where('endless')} AS null_ends",
        f"{count_versions_where('effective_to < effective_from')} AS inverted",
        f"count_if(effective_from <= previous_end) + {duplicate_overlaps_expr} AS overlap_count",
        f"{gaps_expr} + {duplicate_gaps_expr} AS gap_count",
    ).where(
        "open_versions <> 1 OR null_ends + inverted + overlap_count + gap_count > 0"
    )


def find_source_drift(
    history: DataFrame, source: DataFrame, dimension: Dimension
) -> DataFrame:
    """Find keys whose active versions differ from the latest source row, or that one side lacks."""
    key = dimension.key
    attribute_struct = f"struct({', '.join(dimension.attributes)})"
    changes = source.selectExpr(
        key, f"{CHANGE_TIME} AS change_dt", f"{attribute_struct} AS state"
    )
    latest_changes = get_max_row_per_key(changes, [key], ["change_dt", "state"])
    active_states = aggregate(
        history.where(scd2.IS_LIVE),
        [key],
        f"min({attribute_struct}) AS lowest",
        f"max({attribute_struct}) AS highest",
    )
    status_expr = """
        CASE WHEN change_dt IS NULL THEN 'missing_in_source'
             WHEN lowest IS NULL THEN 'missing_in_history'
             ELSE 'differs' END"""
    drifted = latest_changes.join(active_states, key, "full").where(
        "NOT (state <=> lowest AND state <=> highest)"
    )
    return select_with_feed_and_key(
        drifted, dimension, f"{status_expr} AS status", "change_dt"
    )


def get_attribute_changes(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per key, time and changed attribute, with old and new values as strings."""
    key = dimension.key
    attributes = dimension.attributes
    column_types = dict(history.dtypes)

    def with_previous_attributes(df: DataFrame, window: str) -> DataFrame:
        attribute_struct = f"struct({', '.join(attributes)})"
        return df.selectExpr(
            "*", f"lag({attribute_struct}) OVER ({window}) AS previous"
        )

    def build_comparison(column: str) -> str:
        cast_template = (
            "left(string({}), 19)"
            if column_types[column] == "timestamp_ntz"
            else "string({})"
        )
        old_value = cast_template.format(f"previous.{column}")
        new_value = cast_template.format(column)
        return f"'{column}', previous.{column} <=> {column}, {old_value}, {new_value}"

    versions = get_max_row_per_key(
        history, [key, "effective_from"], [*attributes, "deleted_flg"]
    )
    comparisons = ", ".join(map(build_comparison, attributes))
    output_columns = "attribute_name, same, old_value, new_value"
    return (
        Sequences.measure(history, [key], ["effective_from"])
        .scan(versions, with_previous_attributes)
        .where("previous IS NOT NULL")
        .selectExpr(
            key,
            "effective_from AS changed_at",
            f"stack({len(attributes)}, {comparisons}) AS ({output_columns})",
        )
        .where("NOT same")
        .drop("same")
    )
