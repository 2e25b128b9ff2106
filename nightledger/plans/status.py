"""Row counts and watermarks of the warehouse's tables, for checking a run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from nightledger.functions.times import timestamp
from nightledger.operators.relational import union_all
from nightledger.operators.scd2 import IS_OPEN
from nightledger.schemas import BANK_DIMENSIONS, FEED_TABLES, Dimension
from nightledger.storage.warehouse import Snapshot

_MAIN_TABLES = (*FEED_TABLES.values(), "rep_fraud")


def get_table_status(
    snapshot: Snapshot, table_names: Sequence[str] = _MAIN_TABLES
) -> DataFrame:
    """Return each table's row, distinct key, updated row and open version counts and watermark.

    Metrics that do not apply to a table are null.
    """
    watermarks = {
        table: snapshot.watermarks[feed] for feed, table in FEED_TABLES.items()
    }

    def summarize_table(table_name: str) -> DataFrame:
        df = snapshot[table_name]
        updated_count_expr = (
            "count(update_dt)" if "update_dt" in df.columns else "bigint(NULL)"
        )
        open_count_expr = (
            f"count_if({IS_OPEN})" if "effective_to" in df.columns else "bigint(NULL)"
        )
        return df.selectExpr(
            f"'{table_name}' AS table_name",
            "count(*) AS row_count",
            f"count(DISTINCT {df.columns[0]}) AS key_count",
            f"{updated_count_expr} AS updated_rows",
            f"{open_count_expr} AS open_rows",
            f"{timestamp(watermarks.get(table_name))} AS last_update",
        )

    return union_all(map(summarize_table, table_names))


def get_bank_load_status(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return each bank feed's row counts and watermark for the load between two snapshots."""

    def summarize_load(dimension: Dimension) -> DataFrame:
        tagged_df = union_all(
            [
                after[f"stg_{dimension.feed}"].selectExpr("'extracted' AS role"),
                before[dimension.table].selectExpr("'earlier' AS role"),
                after[dimension.table].selectExpr(
                    f"IF({IS_OPEN}, 'open', 'closed') AS role"
                ),
            ]
        )
        history_count_expr = "count_if(role IN ('open', 'closed'))"
        return tagged_df.selectExpr(
            f"'{dimension.feed}' AS feed",
            "count_if(role = 'extracted') AS extracted_rows",
            f"{history_count_expr} AS history_rows",
            f"{history_count_expr} - count_if(role = 'earlier') AS versions_added",
            "count_if(role = 'open') AS open_rows",
            f"{timestamp(after.watermarks[dimension.feed])} AS last_update",
        )

    return union_all(map(summarize_load, BANK_DIMENSIONS))
