"""Inbox queries that take ``(spark, data_dir)``. Any writes go to a sandbox warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from nightledger.inbox import audits, routing
from nightledger.inbox.parsing import (
    BLACKLIST_FILES,
    FILE_FEEDS,
    TERMINAL_FILES,
    TRANSACTION_FILES,
    FileFeed,
    deduplicate_daily,
    get_delivered_dates,
    good_rows,
    get_rejected_rows,
)
from nightledger.operators.relational import union_all
from nightledger.plans.staging import stage_only
from nightledger.plans.trial import create_sandbox_warehouse
from nightledger.schemas import TERMINALS
from nightledger.sources.tables import TableFolder


def inbox_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each inbox file with its routing status and the feed and business date in its name."""
    return routing.route_files(TableFolder(spark, data_dir))


def duplicate_load_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load schedule for the delivered dates and record the rejected files."""
    routed_df = inbox_routing(spark, data_dir).where("status = 'routed'")
    with create_sandbox_warehouse(spark, data_dir).transaction() as txn:
        files_df = txn.replace(
            "stg_files", routing.check_file_watermarks(routed_df, txn.watermarks)
        )
        rejected_df = files_df.where("NOT accepted").drop("accepted")
        txn.append_new("refused_files", rejected_df, rejected_df.columns)
    return routing.build_load_schedule(files_df)


def stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage valid transaction lines as typed rows with their business date."""
    return _stage_feed(spark, data_dir, TRANSACTION_FILES).withColumnRenamed(
        "row_no", "line_no"
    )


def stage_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage valid blacklist entries as typed rows with their business date."""
    return _stage_feed(spark, data_dir, BLACKLIST_FILES)


def stage_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the terminal sheets as one snapshot per business date, with one row per terminal."""
    return deduplicate_daily(
        _stage_feed(spark, data_dir, TERMINAL_FILES), TERMINALS.key
    )


def inbox_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid inbox rows and return them with their rejection reasons."""
    tables = TableFolder(spark, data_dir)
    rejected_df = union_all(
        get_rejected_rows(feed.read(tables), feed) for feed in FILE_FEEDS
    )
    with create_sandbox_warehouse(spark, data_dir).transaction() as txn:
        txn.append_new("quarantine", rejected_df, rejected_df.columns)
    return txn["quarantine"].drop("content")


def terminal_change_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest terminal snapshot with history to find inserts, updates and deletes."""
    tables = TableFolder(spark, data_dir)
    staged_df = good_rows(TERMINAL_FILES.read(tables))
    return audits.detect_terminal_changes(staged_df, tables[TERMINALS.table])


def blacklist_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return previously blacklisted passports that are missing from the latest blacklist."""
    tables = TableFolder(spark, data_dir)
    staged_df = good_rows(BLACKLIST_FILES.read(tables))
    return audits.find_delisted_passports(staged_df, tables["fct_passport_blacklist"])


def _stage_feed(spark: SparkSession, data_dir: str, feed: FileFeed) -> DataFrame:
    return stage_only(
        create_sandbox_warehouse(spark, data_dir), TableFolder(spark, data_dir), feed
    )
