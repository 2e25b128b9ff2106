"""History queries that take ``(spark, data_dir)``. Any writes go to a sandbox warehouse."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from nightledger.histories import audits, lookups
from nightledger.histories.lookups import Holders
from nightledger.operators import scd2
from nightledger.operators.relational import union_all
from nightledger.plans.trial import create_sandbox_warehouse
from nightledger.schemas import ACCOUNTS, BANK_DIMENSIONS, CLIENTS, TERMINALS, Dimension
from nightledger.session import run_in_parallel
from nightledger.sources.tables import TableFolder

PAST_MOMENT = datetime(2024, 2, 1, 12)


def history_repair(
    spark: SparkSession, data_dir: str, dimension: Dimension = CLIENTS
) -> DataFrame:
    """Rebuild an SCD2 history with consistent validity periods, and return it."""
    with create_sandbox_warehouse(spark, data_dir).transaction() as txn:
        return txn.replace(
            dimension.table, scd2.rebuild_history(txn[dimension.table], dimension)
        )


def late_change_splice(
    spark: SparkSession, data_dir: str, dimension: Dimension = ACCOUNTS
) -> DataFrame:
    """Rebuild an SCD2 history with every source row applied at its actual change time.

    This includes late-arriving rows that the watermark would skip.
    """
    source = TableFolder(spark, data_dir)[dimension.bank_table]
    with create_sandbox_warehouse(spark, data_dir).transaction() as txn:
        rebuilt_history = scd2.rebuild_history(txn[dimension.table], dimension, source)
        return txn.replace(dimension.table, rebuilt_history)
