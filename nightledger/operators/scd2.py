"""Operators for type 2 slowly changing dimensions (SCD2), which keep every version of each key.

Change records, snapshots and repairs are all normalized to *change points*: a key's state (its
attributes and ``deleted_flg``) as of ``effective_from``. Change points become versions that each
end one second before the next starts. Any number of changes or days is processed in one pass, and
the stored history may have defects such as duplicate rows or multiple open versions.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.times import MAX_TIMESTAMP, timestamp
from nightledger.operators.relational import (
    aggregate,
    get_max_row_per_key,
    join_null_safe,
    union_all,
)
from nightledger.operators.sequences import Sequences, with_count_up_to
from nightledger.operators.sieve import bloom_prefilter
from nightledger.schemas import CHANGE_TIME, Dimension
from nightledger.storage.scratch import materialize

IS_OPEN = f"effective_to <=> {timestamp(MAX_TIMESTAMP)}"
IS_LIVE = f"{IS_OPEN} AND deleted_flg = 'N'"

# Snapshots per 64-bit mask, at one bit each; the last bit is reserved for the history.
_DATES_PER_MASK = 63


def apply_changes(
    history_df: DataFrame,
    changes_df: DataFrame,
    dimension: Dimension,
    keep_unchanged: bool = False,
) -> DataFrame:
    """Return the full history with the versions from :func:`build_change_versions` added."""
    new_versions_df = build_change_versions(
        history_df, changes_df, dimension, keep_unchanged
    )
    return add_versions(history_df, new_versions_df, dimension)


def apply_snapshots(
    history_df: DataFrame,
    snapshots_df: DataFrame,
    dates: Sequence[datetime],
    dimension: Dimension,
) -> DataFrame:
    """Return the full history with the versions from :func:`build_snapshot_versions` added."""
    if not dates:
        return history_df
    return add_versions(
        history_df,
        build_snapshot_versions(history_df, snapshots_df, dates, dimension),
        dimension,
    )


def build_change_versions(
    history_df: DataFrame,
    changes_df: DataFrame,
    dimension: Dimension,
    keep_unchanged: bool = False,
) -> DataFrame:
    """Build new versions from change records with ``create_dt`` and ``update_dt`` timestamps.

    Changes at or before the key's latest stored ``effective_from`` are ignored, so replays are
    idempotent. Timestamp ties go to the change with the greatest attribute values. A no-op change
    creates no version unless ``keep_unchanged`` is set.
    """
    history_df = bloom_prefilter(history_df, changes_df.select(dimension.key))
    incoming_df = _to_change_points(changes_df, dimension)
    sequences = Sequences.measure(incoming_df, [dimension.key], ["effective_from"])
    points_df = _filter_newer_than_stored(
        _deduplicate_change_points(incoming_df, dimension), history_df, dimension
    )
    if not keep_unchanged:
        points_df = _drop_consecutive_duplicates(
            _flag_new_states(points_df, history_df, dimension), dimension, sequences
        )
        points_df = _drop_leading_unchanged(points_df, sequences)
    return materialize(_assign_effective_to(points_df, dimension, sequences))


def build_snapshot_versions(
    history_df: DataFrame,
    snapshots_df: DataFrame,
    dates: Sequence[datetime],
    dimension: Dimension,
) -> DataFrame:
    """Build new versions from the full snapshots of one or more ``dates``, applied in order.

    ``snapshots_df`` has one row per ``file_date`` and key. A key missing from a snapshot gets one
    soft-delete ('Y') version per absence, with its last attributes, and a new 'N' version when it
    reappears.
    """
    key = dimension.key
    attributes = dimension.attributes
    incoming_df = snapshots_df.selectExpr(
        key, *attributes, "file_date AS effective_from"
    )
    records_df = _filter_newer_than_stored(
        incoming_df, history_df, dimension
    ).unionByName(get_current_state(history_df, dimension))
    # A key has at most one change point per snapshot, so there are no hot keys.
    sequences = Sequences([key], ["effective_from"])
    points_df = _drop_consecutive_duplicates(
        _with_inferred_deletions(records_df, dates, dimension), dimension, sequences
    )
    points_df = _fill_deletion_attributes(
        _flag_new_states(points_df, history_df, dimension), dimension
    )
    return materialize(
        _assign_effective_to(
            _drop_leading_unchanged(points_df, sequences), dimension, sequences
        )
    )


def find_changed_key_candidates(
    history_df: DataFrame,
    snapshots_df: DataFrame,
    dates: Sequence[datetime],
    dimension: Dimension,
) -> DataFrame:
    """Materialize a superset of the keys :func:`build_snapshot_versions` changes, in one shuffle.

    A key is unchanged if, on all ``dates``, it has exactly the attributes of its live versions.
    ``snapshots_df`` may have multiple rows per ``file_date`` and key, and the result may contain
    duplicate keys.
    """
    state_cols = [dimension.key, *dimension.attributes]
    mask_size = _DATES_PER_MASK
    date_literals = ", ".join(map(timestamp, dates))
    date_index = (
        f"int(nullif(array_position(array({date_literals}), file_date), 0) - 1)"
    )
    incoming_df = snapshots_df.selectExpr(
        *state_cols,
        f"{date_index} DIV {mask_size} AS _mask",
        f"{date_index} % {mask_size} AS _bit",
    )
    mask_index_expr = (
        f"explode(sequence(0L, {(len(dates) - 1) // mask_size}L)) AS _mask"
    )
    live_df = history_df.where(IS_LIVE).selectExpr(
        *state_cols, mask_index_expr, f"{mask_size} AS _bit"
    )
    seen_count_expr = "bit_count(bit_or(shiftleft(1L, _bit))) AS _seen"
    states_df = aggregate(
        incoming_df.union(live_df), [*state_cols, "_mask"], seen_count_expr
    )
    is_unchanged = f"_seen > least({mask_size}, {len(dates)} - {mask_size} * _mask)"
    return materialize(
        states_df.where(f"({is_unchanged}) IS NOT TRUE").select(dimension.key)
    )


def build_deletion_versions(
    history_df: DataFrame,
    source_keys_df: DataFrame,
    dimension: Dimension,
    deleted_at: datetime,
) -> DataFrame:
    """Build a soft-delete version at ``deleted_at`` for each live key missing from the source."""
    return (
        get_current_state(history_df, dimension)
        .where(f"effective_from < {timestamp(deleted_at)}")
        .join(source_keys_df.distinct(), dimension.key, "anti")
        .selectExpr(
            dimension.key,
            *dimension.attributes,
            f"{timestamp(deleted_at)} AS effective_from",
            f"{timestamp(MAX_TIMESTAMP)} AS effective_to",
            "'Y' AS deleted_flg",
        )
    )


def add_versions(
    history_df: DataFrame, new_versions_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Append new versions, closing each key's open versions one second before its first new one.

    ``new_versions_df`` is read twice. If it is materialized and small, the history is not shuffled.
    """
    end_times_df = aggregate(
        new_versions_df,
        [dimension.key],
        "min(effective_from) - INTERVAL 1 SECOND AS _end",
    )
    previously_open_df = (
        join_null_safe(history_df.where(IS_OPEN), end_times_df, [dimension.key], "left")
        .withColumn("effective_to", F.expr("coalesce(_end, effective_to)"))
        .drop("_end")
    )
    return union_all(
        [history_df.where(f"NOT ({IS_OPEN})"), previously_open_df, new_versions_df]
    )


def rebuild_history(
    history_df: DataFrame, dimension: Dimension, changes_df: DataFrame | None = None
) -> DataFrame:
    """Rebuild the history from its start times, without duplicates, overlaps, gaps or no-op versions.

    Records in ``changes_df`` are backfilled at their own timestamp, however old, and take
    precedence over a stored version with the same ``effective_from``.
    """
    points_df = history_df.selectExpr(
        "* EXCEPT (effective_to)", "false AS _from_source"
    )
    if changes_df is not None:
        backfill_df = _to_change_points(changes_df, dimension).selectExpr(
            "*", "true AS _from_source"
        )
        points_df = points_df.unionByName(backfill_df)
    sequences = Sequences.measure(points_df, [dimension.key], ["effective_from"])
    deduplicated_df = _deduplicate_change_points(points_df, dimension, "_from_source")
    return _assign_effective_to(
        _drop_consecutive_duplicates(deduplicated_df, dimension, sequences),
        dimension,
        sequences,
    )


def get_current_state(history_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the attributes of the latest live (open, not deleted) version of each key that has one.

    ``effective_from`` is the latest start time among all the key's versions.
    """
    order_cols = ", ".join(["effective_from", *dimension.attributes])
    return (
        aggregate(
            history_df,
            [dimension.key],
            "max(effective_from) AS effective_from",
            f"max(struct({order_cols})) FILTER (WHERE {IS_LIVE}) AS _live",
        )
        .where("_live IS NOT NULL")
        .selectExpr(
            dimension.key,
            *(f"_live.{name}" for name in dimension.attributes),
            "effective_from",
        )
    )


def capture_changes(
    history_df: DataFrame, snapshot_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the keys that a full snapshot inserts ('I'), updates ('U') or deletes ('D').

    ``old`` and ``new`` are structs of the attributes, null on the side where the key is missing.
    """
    state_expr = f"struct({', '.join(dimension.attributes)})"
    old_df = get_current_state(history_df, dimension).selectExpr(
        dimension.key, f"{state_expr} AS old"
    )
    new_df = snapshot_df.selectExpr(dimension.key, f"{state_expr} AS new")
    change_type = (
        "CASE WHEN old IS NULL THEN 'I' WHEN new IS NULL THEN 'D' ELSE 'U' END"
    )
    return (
        old_df.join(new_df, dimension.key, "full")
        .where("NOT old <=> new")
        .selectExpr(dimension.key, f"{change_type} AS change_type", "old", "new")
    )


def _get_state_columns(dimension: Dimension) -> list[str]:
    return [*dimension.attributes, "deleted_flg"]


def _to_change_points(changes_df: DataFrame, dimension: Dimension) -> DataFrame:
    return changes_df.selectExpr(
        dimension.key,
        *dimension.attributes,
        f"{CHANGE_TIME} AS effective_from",
        "'N' AS deleted_flg",
    )


def _deduplicate_change_points(
    points_df: DataFrame, dimension: Dimension, *priority_cols: str
) -> DataFrame:
    dedup_keys = [dimension.key, "effective_from"]
    return get_max_row_per_key(
        points_df, dedup_keys, [*priority_cols, *_get_state_columns(dimension)]
    ).drop(*priority_cols)


def _filter_newer_than_stored(
    points_df: DataFrame, history_df: DataFrame, dimension: Dimension
) -> DataFrame:
    latest_df = aggregate(history_df, [dimension.key], "max(effective_from) AS _latest")
    return (
        join_null_safe(points_df, latest_df, [dimension.key], "left")
        .where("_latest IS NULL OR effective_from > _latest")
        .drop("_latest")
    )


def _with_inferred_deletions(
    records_df: DataFrame, dates: Sequence[datetime], dimension: Dimension
) -> DataFrame:
    """Emit an 'N' point per record, plus a 'Y' point at the next snapshot if it lacks the key."""
    date_literals = ", ".join(timestamp(date) for date in sorted(dates))
    window = f"PARTITION BY {dimension.key} ORDER BY effective_from"
    with_next_df = records_df.selectExpr(
        "*", f"lead(effective_from) OVER ({window}) AS _next_listing"
    ).selectExpr("*", f"array({date_literals}) AS _dates")
    deleted_at_expr = "nullif(get(_dates, _passed), _next_listing)"
    return (
        with_count_up_to(
            with_next_df, "_passed", "_dates", "effective_from", len(dates)
        )
        .selectExpr(
            dimension.key,
            *dimension.attributes,
            f"stack(2, effective_from, 'N', {deleted_at_expr}, 'Y') AS (effective_from, deleted_flg)",
        )
        .where("effective_from IS NOT NULL")
    )


def _flag_new_states(
    points_df: DataFrame, history_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Add ``_novel``: whether the point's state differs from every live version of its key."""
    join_keys = [dimension.key, *_get_state_columns(dimension)]
    live_df = (
        history_df.where(IS_LIVE).selectExpr(*join_keys, "true AS _stored").distinct()
    )
    joined_df = join_null_safe(points_df, live_df, join_keys, "left")
    return joined_df.selectExpr("* EXCEPT (_stored)", "_stored IS NULL AS _novel")


def _fill_deletion_attributes(points_df: DataFrame, dimension: Dimension) -> DataFrame:
    """If a key's first change is a deletion, fill its attributes from the key's first point.

    That point is the latest stored version. The snapshot records in between created no versions,
    though they may have matched an older version that was also left open.
    """
    running_window = f"OVER (PARTITION BY {dimension.key} ORDER BY effective_from ROWS UNBOUNDED PRECEDING)"
    state_expr = f"struct({', '.join(dimension.attributes)})"
    is_leading_deletion = f"deleted_flg = 'Y' AND count_if(_novel) {running_window} = 1"
    filled_state_expr = f"IF({is_leading_deletion}, first({state_expr}) {running_window}, {state_expr}) AS _state"
    other_cols = f"* EXCEPT (_state, {', '.join(dimension.attributes)})"
    return points_df.selectExpr("*", filled_state_expr).selectExpr(
        other_cols, "_state.*"
    )


def _drop_consecutive_duplicates(
    points_df: DataFrame, dimension: Dimension, sequences: Sequences
) -> DataFrame:
    """Keep only the change points whose state differs from the key's previous point."""
    state_expr = f"struct({', '.join(_get_state_columns(dimension))})"
    is_changed = f"NOT {state_expr} <=> lag({state_expr}) OVER ({{window}})"
    return sequences.between_scans(sequences.where(points_df, is_changed))


def _drop_leading_unchanged(points_df: DataFrame, sequences: Sequences) -> DataFrame:
    """Drop the points before a key's first new state; its stored versions stay open until then."""
    has_changed = "bool_or(_novel) OVER ({window} ROWS UNBOUNDED PRECEDING)"
    return sequences.between_scans(
        sequences.where(points_df, has_changed, per=["_novel"]).drop("_novel")
    )


def _assign_effective_to(
    points_df: DataFrame, dimension: Dimension, sequences: Sequences
) -> DataFrame:
    def with_effective_to(df: DataFrame, window: str) -> DataFrame:
        end_expr = f"lead(effective_from) OVER ({window}) - INTERVAL 1 SECOND"
        return df.selectExpr(
            "*", f"coalesce({end_expr}, {timestamp(MAX_TIMESTAMP)}) AS effective_to"
        )

    return sequences.scan(points_df, with_effective_to).selectExpr(*dimension.columns)
