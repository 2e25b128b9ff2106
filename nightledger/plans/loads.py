"""Load jobs for the six feeds.

An ``apply_`` function updates one table and advances the feed's watermark in the same transaction.
A ``load_`` function is a complete job that stages, applies and commits. Loads are idempotent:
rerunning one on the same input leaves the fact and history tables unchanged.
"""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from nightledger.functions.times import MIN_TIMESTAMP
from nightledger.inbox.parsing import (
    BLACKLIST_FILES,
    DELIVERY_ORDER,
    TERMINAL_FILES,
    TRANSACTION_FILES,
    FileFeed,
    deduplicate_daily,
)
from nightledger.operators import scd1, scd2
from nightledger.operators.sieve import bloom_semi_join
from nightledger.plans import writes
from nightledger.plans.staging import (
    Batches,
    quarantine,
    record_files,
    record_refusals,
    stage_bank_changes,
    stage_files,
)
from nightledger.schemas import (
    BANK_DIMENSIONS,
    CHANGE_TIME,
    TERMINALS,
    TRANSACTION_ATTRIBUTES,
    Dimension,
)
from nightledger.session import run_in_parallel
from nightledger.sources.bank import Bank, filter_changed_since
from nightledger.sources.tables import Inbox
from nightledger.storage.warehouse import Transaction, Warehouse

_log = logging.getLogger(__name__)


def build_transaction_upserts(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Build the fact rows to upsert for incoming transactions; the latest delivery takes precedence."""
    return scd1.upserted_rows(
        target_df, source_df, "trans_id", TRANSACTION_ATTRIBUTES, DELIVERY_ORDER
    )


def merge_blacklist(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return the blacklist with new passports inserted and existing ones marked as seen again."""
    return scd1.insert_or_touch(target_df, source_df, "passport_num", ["entry_dt"])


def build_terminal_versions(history_df: DataFrame, batches: Batches) -> DataFrame:
    """Build new SCD2 terminal versions, treating each date's rows as a full snapshot."""
    keys_df = scd2.find_changed_key_candidates(
        history_df, batches.rows, batches.dates, TERMINALS
    )
    snapshots_df = deduplicate_daily(
        bloom_semi_join(batches.rows, keys_df), TERMINALS.key
    )
    return scd2.build_snapshot_versions(
        bloom_semi_join(history_df, keys_df), snapshots_df, batches.dates, TERMINALS
    )


def apply_transactions(change: Transaction, batches: Batches) -> None:
    """Upsert the batches after the watermark into ``fct_transactions``."""
    new_batches = batches.after(change.watermarks[TRANSACTION_FILES.name])
    if new_batches.dates:
        existing_df = writes.find_transactions(change, new_batches.rows)
        writes.upsert_transactions(
            change,
            build_transaction_upserts(existing_df, new_batches.rows),
            existing_df,
        )
        change.advance(TRANSACTION_FILES.name, new_batches.dates[-1])


def apply_blacklist(change: Transaction, batches: Batches) -> None:
    """Upsert all batches into ``fct_passport_blacklist``; replaying an old batch is safe."""
    if not batches.dates:
        return
    table = "fct_passport_blacklist"
    merged_df = merge_blacklist(change[table], batches.rows)
    is_replay = batches.dates[-1] <= change.watermarks[BLACKLIST_FILES.name]
    if not (is_replay and merged_df.subtract(change[table]).isEmpty()):
        change.replace(table, merged_df)
        change.advance(BLACKLIST_FILES.name, batches.dates[-1])


def apply_terminals(change: Transaction, batches: Batches) -> None:
    """Apply the snapshots after the watermark to ``dim_terminals_hist``."""
    new_batches = batches.after(change.watermarks[TERMINALS.feed])
    if new_batches.dates:
        writes.add_versions(
            change,
            TERMINALS,
            build_terminal_versions(change[TERMINALS.table], new_batches),
        )
        change.advance(TERMINALS.feed, new_batches.dates[-1])


def apply_bank_changes(
    change: Transaction, dimension: Dimension, staged_df: DataFrame
) -> None:
    """Apply the source rows changed after the watermark to the dimension's history."""
    changed_df = filter_changed_since(staged_df, change.watermarks[dimension.feed])
    max_change_time = changed_df.selectExpr(f"max({CHANGE_TIME})").first()[0]
    if max_change_time is not None:
        new_versions_df = scd2.build_change_versions(
            change[dimension.table], changed_df, dimension
        )
        writes.add_versions(change, dimension, new_versions_df)
        change.advance(dimension.feed, max_change_time)


BATCH_HANDLERS = {
    TRANSACTION_FILES: apply_transactions,
    BLACKLIST_FILES: apply_blacklist,
    TERMINAL_FILES: apply_terminals,
}


def load_files(
    warehouse: Warehouse, inbox: Inbox, feed: FileFeed, run_dt: datetime | None = None
) -> None:
    """Load one feed's daily files, recording invalid rows and rejected files instead of failing.

    Files are recorded in the ledger under ``run_dt`` (default: now) in the commit that loads them.
    """
    with warehouse.transaction() as change:
        watermark = change.watermarks[feed.name]
        delivery = stage_files(change, feed, inbox, watermark)
        steps = [
            partial(BATCH_HANDLERS[feed], change, delivery.batches),
            partial(quarantine, change, delivery),
            partial(record_refusals, change, delivery, watermark),
            partial(record_files, change, delivery.outcomes("loaded"), run_dt),
        ]
        run_in_parallel(warehouse.spark, steps)
    _log.info("%s: loaded up to %s", feed.name, change.watermarks[feed.name])


def backfill_transactions(
    warehouse: Warehouse, inbox: Inbox, run_dt: datetime | None = None
) -> None:
    """Merge transaction files dated at or before the watermark, which the nightly load rejects.

    Missing transactions are inserted and existing ones overwritten, unless a later file wrote them.
    The watermark is unchanged. The ledger marks these files 'backfilled' and later files 'staged'.
    """
    with warehouse.transaction() as change:
        watermark = change.watermarks[TRANSACTION_FILES.name]
        delivery = stage_files(change, TRANSACTION_FILES, inbox)
        quarantine(change, delivery)
        record_files(change, delivery.outcomes("backfilled", up_to=watermark), run_dt)
        late_batches = delivery.batches.up_to(watermark)
        if late_batches.dates:
            compare_columns = (*TRANSACTION_ATTRIBUTES, "create_dt", "update_dt")
            existing_df = writes.find_transactions(
                change, late_batches.rows, compare_columns
            )
            merge_args = ("trans_id", TRANSACTION_ATTRIBUTES, DELIVERY_ORDER)
            upserts_df = scd1.backfilled_rows(
                existing_df, late_batches.rows, *merge_args
            )
            writes.upsert_transactions(change, upserts_df, existing_df)
    _log.info("transactions: %d past days backfilled", len(late_batches.dates))


def load_bank(
    warehouse: Warehouse, bank: Bank, dimensions: Sequence[Dimension] = BANK_DIMENSIONS
) -> None:
    """Load changed cards, accounts and clients, committing histories and watermarks atomically."""

    def load_dimension(dimension: Dimension) -> None:
        apply_bank_changes(
            change, dimension, stage_bank_changes(change, dimension, bank)
        )

    with warehouse.transaction() as change:
        run_in_parallel(
            warehouse.spark,
            [partial(load_dimension, dimension) for dimension in dimensions],
        )
    for dimension in dimensions:
        _log.info(
            "%s: loaded up to %s", dimension.feed, change.watermarks[dimension.feed]
        )


def load_bank_deletes(
    warehouse: Warehouse, bank: Bank, deleted_at: datetime
) -> dict[Dimension, DataFrame]:
    """Soft-delete keys missing from the bank source and return their new versions, flagged 'Y'.

    An incremental extract cannot detect deletes, so all source keys are staged in the
    ``stg_<feed>_keys`` tables.
    """

    def soft_delete_missing_keys(dimension: Dimension) -> DataFrame:
        source_df = bank.extract(dimension.bank_table, MIN_TIMESTAMP)
        keys_df = change.replace(
            f"stg_{dimension.feed}_keys", source_df.select(dimension.key)
        )
        versions_df = scd2.build_deletion_versions(
            change[dimension.table], keys_df, dimension, deleted_at
        )
        deleted_df = change.replace(f"stg_{dimension.feed}_deleted", versions_df)
        writes.add_versions(change, dimension, deleted_df)
        return deleted_df

    with warehouse.transaction() as change:
        steps = [
            partial(soft_delete_missing_keys, dimension)
            for dimension in BANK_DIMENSIONS
        ]
        return dict(
            zip(BANK_DIMENSIONS, run_in_parallel(warehouse.spark, steps), strict=True)
        )
