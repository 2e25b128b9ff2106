"""Incremental fact and history writes whose cost scales with the change, not the table size.

New transactions are appended to their monthly partition. Updates go to a small corrections table
that is merged on read until :func:`compact` applies it to the fact table. SCD2 versions are
partitioned by the month of ``effective_to``, so a load rewrites only the open versions.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.times import MAX_TIMESTAMP, month_number
from nightledger.operators import scd2
from nightledger.operators.sieve import bloom_semi_join
from nightledger.schemas import CORRECTIONS_TABLE, FACT_TABLE, Dimension
from nightledger.session import run_in_parallel
from nightledger.storage.scratch import materialize
from nightledger.storage.tables import UNPARTITIONED, partitions_of
from nightledger.storage.warehouse import Snapshot, Transaction

# The rows of the latest upsert, each with ``former_card_num`` and ``former_trans_date``.
UPSERT_STAGING_TABLE = "stg_upserted_transactions"


def find_transactions(
    snapshot: Snapshot, ids_df: DataFrame, columns: Sequence[str] = ("create_dt",)
) -> DataFrame:
    """Look up ``ids_df`` in the fact table, reading only the lookup columns and ``columns``.

    IDs increase roughly with time, so a range filter lets the scan skip most historical data.
    """
    min_id, max_id = ids_df.selectExpr("min(trans_id)", "max(trans_id)").first()
    select_cols = dict.fromkeys(
        ["trans_id", "trans_date", "card_num", "stored_in", *columns]
    )
    fact_df = snapshot.located_transactions().where(
        F.col("trans_id").between(min_id, max_id)
    )
    return materialize(
        bloom_semi_join(fact_df.select(*select_cols), ids_df.select("trans_id"))
    )


def upsert_transactions(
    change: Transaction, df: DataFrame, existing_df: DataFrame
) -> None:
    """Upsert fact rows, one per ID, given their existing matches from :func:`find_transactions`."""
    previous_df = existing_df.selectExpr(
        "trans_id",
        "stored_in",
        "card_num AS former_card_num",
        "trans_date AS former_trans_date",
    )
    upserted_df, months = run_in_parallel(
        change.spark,
        [
            partial(
                change.replace,
                UPSERT_STAGING_TABLE,
                df.join(previous_df, "trans_id", "left"),
            ),
            partial(partitions_of, existing_df, "stored_in"),
        ],
    )
    writes = [
        partial(
            change.append,
            FACT_TABLE,
            upserted_df.where("stored_in IS NULL").select(df.columns),
        )
    ]
    if months:
        updates_df = upserted_df.where("stored_in IS NOT NULL").select(
            *df.columns, "stored_in"
        )
        unchanged_df = change.read(CORRECTIONS_TABLE, months).join(
            updates_df, "trans_id", "anti"
        )
        writes.append(
            partial(
                change.append,
                CORRECTIONS_TABLE,
                unchanged_df.unionByName(updates_df),
                months,
            )
        )
    run_in_parallel(change.spark, writes)


def add_versions(change: Transaction, dimension: Dimension, new_df: DataFrame) -> None:
    """Append SCD2 versions to a history table and close the open versions they supersede."""
    open_partitions = [month_number(MAX_TIMESTAMP)]
    open_df = change.read(dimension.table, open_partitions)
    change.append(
        dimension.table, scd2.add_versions(open_df, new_df, dimension), open_partitions
    )


def compact(change: Transaction, table_name: str) -> None:
    """Rewrite partitions that span multiple directories into evenly sized files.

    An adopted table is fully rewritten, which also partitions it. Compacting the fact table merges
    in its corrections.
    """
    table = change.tables[table_name]
    partition_ids = [partition for partition, _ in table.folders]
    fragmented = {
        partition
        for partition in table.partitions
        if partition_ids.count(partition) > 1
    }
    if table_name == FACT_TABLE:
        fragmented |= change.tables[CORRECTIONS_TABLE].partitions
        fragmented |= partitions_of(change[CORRECTIONS_TABLE], table.partition)
    if not (fragmented or table.adopted):
        return
    df = change.read(table_name, None if table.adopted else fragmented)
    if table.partition == UNPARTITIONED:
        df = df.hint("rebalance")
    else:
        df = df.withColumn("_part", F.expr(table.partition)).hint("rebalance", "_part")
    if table.adopted:
        change.replace(table_name, df.drop("_part"))
    else:
        change.append(table_name, df.drop("_part"), fragmented)
    if table_name == FACT_TABLE:
        change.tables[CORRECTIONS_TABLE] = change.tables[CORRECTIONS_TABLE]._replace(
            folders=()
        )
