"""Route inbox files to feeds and determine which business dates can be loaded."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from nightledger.functions.text import file_date, file_feed
from nightledger.functions.times import time_by_feed
from nightledger.inbox.parsing import FILE_FEEDS
from nightledger.operators.relational import aggregate, with_pushdown_barrier
from nightledger.sources.tables import TableSource

# Files with no day-of-month pattern in their name are not daily files and are ignored.
_DAY_OF_MONTH = "[0-3][0-9]"


def route_files(inbox: TableSource) -> DataFrame:
    """Return one row per file with its feed, business date, row count and routing status."""
    names_df = inbox["inbox_lines"].select("file_name")
    names_df = names_df.union(inbox["inbox_sheet_rows"].select("file_name"))
    return route_file_names(
        with_pushdown_barrier(
            aggregate(names_df, ["file_name"], "count(*) AS row_count")
        )
    )


def route_file_names(files_df: DataFrame) -> DataFrame:
    """Parse ``feed`` and ``file_date`` from ``file_name`` and add the routing ``status``."""
    status_expr = f"""
        CASE WHEN file_name NOT RLIKE '{_DAY_OF_MONTH}' THEN 'ignored'
             WHEN feed NOT IN {tuple(feed.name for feed in FILE_FEEDS)} THEN 'unknown_feed'
             WHEN file_date IS NULL THEN 'bad_date'
             ELSE 'routed' END"""
    other_cols = [name for name in files_df.columns if name != "file_name"]
    return files_df.selectExpr(
        "*",
        f"{file_feed('file_name')} AS feed",
        f"{file_date('file_name')} AS file_date",
    ).selectExpr(
        "file_name", "feed", "file_date", f"{status_expr} AS status", *other_cols
    )


def check_file_watermarks(
    files_df: DataFrame, watermarks: Mapping[str, datetime]
) -> DataFrame:
    """Add the feed's watermark (``last_update``) and an ``accepted`` flag to each routed file."""
    guarded_feeds = ", ".join(f"'{feed.name}'" for feed in FILE_FEEDS if feed.guarded)
    return files_df.selectExpr(
        "feed", "file_name", "file_date", f"{time_by_feed(watermarks)} AS last_update"
    ).selectExpr(
        "*", f"feed NOT IN ({guarded_feeds}) OR file_date > last_update AS accepted"
    )


def build_load_schedule(checked_df: DataFrame) -> DataFrame:
    """Return one row per feed and date; ``load_order`` numbers each feed's accepted dates."""
    dates_df = aggregate(
        checked_df,
        ["feed", "file_date", "last_update", "accepted"],
        "count(*) AS file_count",
    )
    load_order_expr = "count_if(accepted) OVER (PARTITION BY feed ORDER BY file_date)"
    return dates_df.selectExpr(
        "feed",
        "file_date",
        "file_count",
        "last_update",
        "accepted",
        f"IF(accepted, {load_order_expr}, NULL) AS load_order",
    )
