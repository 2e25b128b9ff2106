"""Warehouse jobs exposed as query functions that take ``(spark, data_dir)``.

Each runs its job on a sandbox copy of the tables in ``data_dir`` and returns what was written.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from nightledger.fraud.rules import detect_fraud_events
from nightledger.fraud.summaries import diff_events
from nightledger.functions.times import MIN_TIMESTAMP, time_by_feed
from nightledger.histories.audits import select_with_feed_and_key
from nightledger.inbox.parsing import (
    BLACKLIST_FILES,
    TERMINAL_FILES,
    TRANSACTION_FILES,
    FileFeed,
    get_delivered_dates,
)
from nightledger.operators.relational import aggregate, union_all
from nightledger.plans import loads, nightly, staging
from nightledger.plans.status import get_bank_load_status, get_table_status
from nightledger.plans.trial import create_empty_sandbox, create_sandbox_warehouse
from nightledger.schemas import (
    ACCOUNTS,
    BANK_DIMENSIONS,
    CARDS,
    CHANGE_TIME,
    CLIENTS,
    FEED_TABLES,
    TERMINALS,
    Dimension,
)
from nightledger.session import run_in_parallel
from nightledger.sources.tables import TableFolder

RUN_TIME = datetime(2024, 3, 15)
PREVIOUS_RUN_TIME = datetime(2024, 3, 1)


def nightly_run(
    spark: SparkSession, data_dir: str, report_dt: datetime = RUN_TIME
) -> DataFrame:
    """Archive the inbox, load all six feeds and return the resulting fraud report."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    tables = TableFolder(spark, data_dir)
    nightly.run_nightly(warehouse, tables, tables, report_dt)
    return warehouse["rep_fraud"]


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new warehouse from the inbox and the bank, and return row counts for its six tables."""
    warehouse = create_empty_sandbox(spark)
    tables = TableFolder(spark, data_dir)
    nightly.load_all(warehouse, tables, tables)
    status_df = get_table_status(warehouse.snapshot(), list(FEED_TABLES.values()))
    return status_df.drop("updated_rows", "open_rows")


def fraud_report_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud events added or removed by the nightly loads."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    tables = TableFolder(spark, data_dir)

    def load_and_detect_events() -> DataFrame:
        nightly.load_all(warehouse, tables, tables)
        return detect_fraud_events(warehouse.snapshot())

    return diff_events(
        *run_in_parallel(
            spark, [lambda: detect_fraud_events(tables), load_and_detect_events]
        )
    )


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new daily files and return the transaction fact table; corrections overwrite rows."""
    return _run_file_load(spark, data_dir, TRANSACTION_FILES)


def backfill_past_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving or re-sent files for past days and return the transaction fact table."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    loads.backfill_transactions(warehouse, TableFolder(spark, data_dir))
    return warehouse[FEED_TABLES[TRANSACTION_FILES.name]]


def load_passport_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blacklist after the daily files insert new passports and mark existing ones as seen."""
    return _run_file_load(spark, data_dir, BLACKLIST_FILES)


def load_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply changes, deletes and reactivations from new snapshots and return the terminal history."""
    return _run_file_load(spark, data_dir, TERMINAL_FILES)


def load_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cards changed since the watermark and return the card history."""
    return _run_bank_load(spark, data_dir, CARDS)


def load_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load accounts changed since the watermark and return the account history."""
    return _run_bank_load(spark, data_dir, ACCOUNTS)


def load_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load clients changed since the watermark and return the client history."""
    return _run_bank_load(spark, data_dir, CLIENTS)


def load_bank_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cards, accounts and clients in one commit, and return change counts for each load."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    snapshot_before = warehouse.snapshot()
    loads.load_bank(warehouse, TableFolder(spark, data_dir))
    return get_bank_load_status(snapshot_before, warehouse.snapshot())


def bank_incremental_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and list the cards, accounts and clients changed since their watermarks."""
    bank = TableFolder(spark, data_dir)

    def extract_changes(dimension: Dimension) -> DataFrame:
        staged_df = staging.stage_bank_changes(change, dimension, bank)
        return select_with_feed_and_key(
            staged_df,
            dimension,
            f"{CHANGE_TIME} AS change_dt",
            "create_dt",
            "update_dt",
        )

    with create_sandbox_warehouse(spark, data_dir).transaction() as change:
        steps = [partial(extract_changes, dimension) for dimension in BANK_DIMENSIONS]
        return union_all(run_in_parallel(spark, steps))


def bank_logical_deletes(
    spark: SparkSession, data_dir: str, moment: datetime = RUN_TIME
) -> DataFrame:
    """Soft-delete keys missing from the bank source and return their full histories."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    deletes_by_dimension = loads.load_bank_deletes(
        warehouse, TableFolder(spark, data_dir), moment
    )
    return union_all(
        select_with_feed_and_key(
            warehouse[dimension.table].join(deleted_df, dimension.key, "semi"),
            dimension,
            "effective_from",
            "effective_to",
            "deleted_flg",
        )
        for dimension, deleted_df in deletes_by_dimension.items()
    )


def terminal_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the terminal history from snapshots alone, processing all days in one pass."""
    warehouse = create_empty_sandbox(spark)
    loads.load_files(warehouse, TableFolder(spark, data_dir), TERMINAL_FILES)
    return warehouse[TERMINALS.table]


def _run_file_load(spark: SparkSession, data_dir: str, feed: FileFeed) -> DataFrame:
    warehouse = create_sandbox_warehouse(spark, data_dir)
    loads.load_files(warehouse, TableFolder(spark, data_dir), feed)
    return warehouse[FEED_TABLES[feed.name]]


def _run_bank_load(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    warehouse = create_sandbox_warehouse(spark, data_dir)
    loads.load_bank(warehouse, TableFolder(spark, data_dir), [dimension])
    return warehouse[dimension.table]
