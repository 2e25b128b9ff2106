"""Streaming loads that handle out-of-order rows and arbitrary batch boundaries.

A batch whose rows are all newer than previously received rows is applied like a nightly load. A
batch with late data rewinds to the latest commit that contains only older rows, and recomputes its
keys by replaying the journal on top of that commit. A fully processed stream therefore matches the
nightly load, and each batch reads only the daily journal partitions it needs to replay. A stream
must be the only writer to its table.
"""

from collections.abc import Callable
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from nightledger.functions.times import days_from, months_from, timestamp
from nightledger.inbox.parsing import (
    BLACKLIST_FILES,
    TERMINAL_FILES,
    TRANSACTION_FILES,
    FileFeed,
    good_rows,
)
from nightledger.operators import scd2
from nightledger.operators.relational import semi_join, anti_join
from nightledger.plans import writes
from nightledger.plans.loads import (
    build_terminal_versions,
    merge_blacklist,
    build_transaction_upserts,
)
from nightledger.plans.staging import Batches, Delivery, quarantine, record_refusals
from nightledger.schemas import CHANGE_TIME, TERMINALS, Dimension
from nightledger.session import run_in_parallel
from nightledger.sources.bank import filter_changed_since
from nightledger.storage.warehouse import Snapshot, Transaction, Warehouse
from nightledger.streaming.commits import append_to_journal, journaled, start_stream

# Commit metadata key for the terminal snapshot dates received so far.
_SNAPSHOT_DATES = "stream_terminals_dates"
# A batch that is late by more than this many commits is replayed from the start of the stream.
_MAX_TRACKED_COMMITS = 256


class _RewindPoint(NamedTuple):
    """A ``base`` snapshot of rows before ``since``, and the journal rows to replay, ``earlier``."""

    base: Snapshot
    since: datetime
    earlier: DataFrame

    def received(self, fresh: DataFrame, key: str) -> DataFrame:
        """Union a batch with the journal rows for its keys that the base snapshot lacks."""
        return fresh.unionByName(semi_join(self.earlier, fresh.select(key)))


_FileStep = Callable[[Transaction, Batches, _RewindPoint | None], None]


def start_transactions(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of inbox lines into ``fct_transactions``."""
    return _start_file_stream(
        warehouse, lines, TRANSACTION_FILES, _upsert_transactions, every
    )


def start_blacklist(
    warehouse: Warehouse, sheet_rows: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of sheet rows into ``fct_passport_blacklist``."""
    return _start_file_stream(
        warehouse, sheet_rows, BLACKLIST_FILES, _upsert_blacklist, every
    )


def start_terminals(
    warehouse: Warehouse, sheet_rows: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Apply a stream of sheet rows to ``dim_terminals_hist``. A snapshot may span micro-batches."""
    return _start_file_stream(
        warehouse, sheet_rows, TERMINAL_FILES, _apply_snapshots, every
    )


def start_bank_changes(
    warehouse: Warehouse,
    changes: DataFrame,
    dimension: Dimension,
    every: str | None = None,
) -> StreamingQuery:
    """Apply a change stream to an SCD2 dimension, inserting late changes in event-time order."""
    feed, change_time = dimension.feed, CHANGE_TIME

    def process_batch(
        change: Transaction, batch_df: DataFrame, initial_snapshot: Snapshot
    ) -> None:
        new_df = append_to_journal(
            change,
            feed,
            filter_changed_since(batch_df, initial_snapshot.watermarks[feed]),
        )
        oldest, newest = new_df.selectExpr(
            f"min({change_time})", f"max({change_time})"
        ).first()
        if newest is None:
            return
        if rewind := _find_rewind_point(
            warehouse, change, feed, change_time, oldest, newest
        ):
            keys_df = new_df.select(dimension.key)
            base_df = semi_join(rewind.base[dimension.table], keys_df)
            history_df = scd2.apply_changes(
                base_df, rewind.received(new_df, dimension.key), dimension
            )
            _replace_versions(change, dimension, history_df, keys_df, oldest)
        else:
            new_versions_df = scd2.build_change_versions(
                change[dimension.table], new_df, dimension
            )
            writes.add_versions(change, dimension, new_versions_df)
        change.advance(feed, newest)

    return start_stream(changes, warehouse, feed, process_batch, every)


def _start_file_stream(
    warehouse: Warehouse,
    rows: DataFrame,
    feed: FileFeed,
    apply_batch: _FileStep,
    every: str | None,
) -> StreamingQuery:
    """Parse and journal each batch, quarantine invalid rows and apply the accepted ones."""

    def load(change: Transaction, fresh: Batches) -> None:
        rewind = _find_rewind_point(
            warehouse, change, feed.name, "file_date", fresh.dates[0], fresh.dates[-1]
        )
        apply_batch(
            change, fresh, rewind and rewind._replace(earlier=good_rows(rewind.earlier))
        )
        change.advance(feed.name, fresh.dates[-1])

    def process_batch(
        change: Transaction, batch_df: DataFrame, initial_snapshot: Snapshot
    ) -> None:
        watermark = initial_snapshot.watermarks[feed.name]
        delivery = Delivery.of(
            feed, append_to_journal(change, feed.name, feed.parse(batch_df))
        )
        new_batches = (
            delivery.batches.after(watermark) if feed.guarded else delivery.batches
        )
        steps = [
            lambda: quarantine(change, delivery),
            lambda: record_refusals(change, delivery, watermark),
        ]
        if new_batches.dates:
            steps.append(lambda: load(change, new_batches))
        run_in_parallel(change.spark, steps)

    return start_stream(rows, warehouse, feed.name, process_batch, every)


def _find_rewind_point(
    warehouse: Warehouse,
    change: Transaction,
    feed: str,
    time: str,
    oldest: datetime,
    newest: datetime,
) -> _RewindPoint | None:
    """Find the rewind point for a batch whose ``time`` ranges from ``oldest`` to ``newest``.

    Return None if the batch is in order. Also update the candidate commits tracked in the commit
    metadata: those whose maximum event time (``newest``) precedes the minimum event time of all
    rows received after them (``since``).
    """
    state_key = f"stream_{feed}_commits"
    min_time = oldest.isoformat()
    state = change.notes.get(state_key, {"newest": "", "commits": []})
    latest_commit = {
        "version": change.version,
        "newest": state["newest"],
        "since": min_time,
    }
    initial_commit, *later_commits = (
        commit | {"since": min(commit["since"], min_time)}
        for commit in (*state["commits"], latest_commit)
        if commit["newest"] < min_time
    )
    commits = [initial_commit, *later_commits[-_MAX_TRACKED_COMMITS:]]
    change.notes[state_key] = {
        "newest": max(state["newest"], newest.isoformat()),
        "commits": commits,
    }
    if commits[-1]["version"] == change.version:
        return None
    since = datetime.fromisoformat(commits[-1]["since"])
    replay_df = journaled(change, feed, days_from(since)).where(
        f"{time} >= {timestamp(since)}"
    )
    return _RewindPoint(warehouse.snapshot(commits[-1]["version"]), since, replay_df)


def _upsert_transactions(
    change: Transaction, fresh: Batches, rewind: _RewindPoint | None
) -> None:
    existing_df = writes.find_transactions(change, fresh.rows)
    if rewind:
        base_df = writes.find_transactions(rewind.base, fresh.rows)
        upserts_df = build_transaction_upserts(
            base_df, rewind.received(fresh.rows, "trans_id")
        )
    else:
        upserts_df = build_transaction_upserts(existing_df, fresh.rows)
    writes.upsert_transactions(change, upserts_df, existing_df)


def _upsert_blacklist(
    change: Transaction, fresh: Batches, rewind: _RewindPoint | None
) -> None:
    table = "fct_passport_blacklist"
    key = "passport_num"
    if not rewind:
        change.replace(table, merge_blacklist(change[table], fresh.rows))
        return
    keys_df = fresh.rows.select(key)
    merged_df = merge_blacklist(
        semi_join(rewind.base[table], keys_df), rewind.received(fresh.rows, key)
    )
    change.replace(table, anti_join(change[table], keys_df).unionByName(merged_df))


def _apply_snapshots(
    change: Transaction, fresh: Batches, rewind: _RewindPoint | None
) -> None:
    """Apply terminal snapshots to the SCD2 history.

    Late rows for known snapshot dates affect only their own terminals. A late snapshot with a new
    date can mark any terminal as deleted, so all keys are recomputed.
    """
    table, key = TERMINALS.table, TERMINALS.key
    known_dates = [
        datetime.fromisoformat(date) for date in change.notes.get(_SNAPSHOT_DATES, [])
    ]
    all_dates = sorted({*known_dates, *fresh.dates})
    change.notes[_SNAPSHOT_DATES] = [date.isoformat() for date in all_dates]
    if not rewind:
        writes.add_versions(
            change, TERMINALS, build_terminal_versions(change[table], fresh)
        )
        return
    keys_df = None
    base_df = rewind.base[table]
    replay_df = fresh.rows.unionByName(rewind.earlier)
    if all_dates == known_dates:
        keys_df = fresh.rows.select(key)
        base_df = semi_join(base_df, keys_df)
        replay_df = rewind.received(fresh.rows, key)
    snapshots = Batches(replay_df, [date for date in all_dates if date >= rewind.since])
    history_df = scd2.add_versions(
        base_df, build_terminal_versions(base_df, snapshots), TERMINALS
    )
    _replace_versions(change, TERMINALS, history_df, keys_df, fresh.dates[0])


def _replace_versions(
    change: Transaction,
    dimension: Dimension,
    history_df: DataFrame,
    keys_df: DataFrame | None,
    oldest: datetime,
) -> None:
    """Write ``history_df`` to the monthly partitions affected by changes since ``oldest``.

    Replace the versions of the keys in ``keys_df``, or of all keys if it is None.
    """
    months = months_from(oldest - timedelta(seconds=1))
    versions_df = history_df.where(change.tables[dimension.table].within(months))
    if keys_df is not None:
        versions_df = anti_join(
            change.read(dimension.table, months), keys_df
        ).unionByName(versions_df)
    change.append(dimension.table, versions_df, months)
