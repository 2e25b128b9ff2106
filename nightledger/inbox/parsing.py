"""Parse raw text lines and sheet rows into typed rows with a validation status.

Each parser returns every row from its feed's validly named files, with ``file_name``, ``row_no``
and ``file_date``. The ``verdict`` column is 'good', 'skipped' for headers and blank rows, or the
rejection reason. Rejected rows keep their original text in ``content``.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from nightledger.functions.text import (
    field,
    file_date,
    parse_amount,
    parse_date,
    parse_time,
)
from nightledger.operators.relational import (
    with_pushdown_barrier,
    get_max_row_per_key,
    union_all,
)
from nightledger.schemas import SHEETS, TERMINALS
from nightledger.sources.tables import Inbox

IS_VALID = "verdict = 'good'"
IS_REJECTED = "verdict NOT IN ('good', 'skipped')"

# Deduplication order: for each file date and key, keep the greatest row by these columns.
DELIVERY_ORDER = ("file_name", "row_no")


@dataclass(frozen=True)
class FileFeed:
    """A feed of daily files. A ``guarded`` feed rejects dates at or before its watermark."""

    name: str
    parse: Callable[[DataFrame], DataFrame]
    guarded: bool

    def read(self, inbox: Inbox) -> DataFrame:
        """Read and parse this feed's rows from the inbox."""
        return self.parse(inbox.open_feed(self.name).rows)


def parse_transactions(lines: DataFrame) -> DataFrame:
    """Parse ``id;time;amount;card;type;result;terminal`` lines, without quoting or trimming."""
    raw_df = _select_feed_rows(lines, "transactions").selectExpr(
        "file_name",
        "line_no AS row_no",
        "file_date",
        "split(line_text, ';') AS cells",
        "line_text = '' AS blank",
        "line_text AS content",
    )
    column_exprs = {
        "trans_id": field("cells", 0),
        "trans_date": parse_time("get(cells, 1)"),
        "card_num": field("cells", 3),
        "oper_type": field("cells", 4),
        "amt": parse_amount("get(cells, 2)"),
        "oper_result": field("cells", 5),
        "terminal": field("cells", 6),
    }
    reject_rules = {
        "field_count": "size(cells) <> 7",
        "missing_key": "trans_id IS NULL",
        "bad_date": "trans_date IS NULL",
        "bad_amount": "amt IS NULL",
    }
    return _parse_and_validate(raw_df, column_exprs, reject_rules)


def parse_blacklist(sheet_rows: DataFrame) -> DataFrame:
    """Parse the 'blacklist' sheet (columns: entry date, passport)."""
    column_exprs = {
        "passport_num": field("cells", 1),
        "entry_dt": parse_date("get(cells, 0)"),
    }
    reject_rules = {
        "missing_key": "passport_num IS NULL",
        "bad_date": "entry_dt IS NULL",
    }
    return _parse_and_validate(
        _select_sheet_rows(sheet_rows, "passport"), column_exprs, reject_rules
    )


def parse_terminals(sheet_rows: DataFrame) -> DataFrame:
    """Parse the 'terminals' sheet (columns: id, type, city, address)."""
    names = (TERMINALS.key, *TERMINALS.attributes)
    column_exprs = {
        name: field("cells", position) for position, name in enumerate(names)
    }
    reject_rules = {"missing_key": "terminal_id IS NULL"}
    return _parse_and_validate(
        _select_sheet_rows(sheet_rows, "terminals"), column_exprs, reject_rules
    )


TRANSACTION_FILES = FileFeed("transactions", parse_transactions, guarded=True)
BLACKLIST_FILES = FileFeed("passport", parse_blacklist, guarded=False)
TERMINAL_FILES = FileFeed("terminals", parse_terminals, guarded=True)
FILE_FEEDS = (TRANSACTION_FILES, BLACKLIST_FILES, TERMINAL_FILES)


def good_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return parsed_df.where(IS_VALID).drop("verdict", "content")


def get_rejected_rows(parsed_df: DataFrame, feed: FileFeed) -> DataFrame:
    """Return the rows that failed validation, in the quarantine table's schema."""
    return parsed_df.where(IS_REJECTED).selectExpr(
        f"'{feed.name}' AS feed", "file_name", "row_no", "verdict AS reason", "content"
    )


def get_delivered_dates(inbox: Inbox) -> DataFrame:
    """Return the ``feed`` and ``file_date`` of every valid row in the inbox."""
    return union_all(
        good_rows(feed.read(inbox)).selectExpr(f"'{feed.name}' AS feed", "file_date")
        for feed in FILE_FEEDS
    )


def deduplicate_daily(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate with :func:`get_latest_valid_rows` and drop ``file_name`` and ``row_no``."""
    return get_latest_valid_rows(df, key).drop(*DELIVERY_ORDER)


def get_latest_valid_rows(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate valid rows by file date and key, keeping the last row of the last file."""
    key_cols = ["file_date", key]
    value_cols = [
        name for name in df.columns if name not in (*key_cols, *DELIVERY_ORDER)
    ]
    return get_max_row_per_key(df, key_cols, [*DELIVERY_ORDER, *value_cols])


def union_sheet_feeds(blacklist: DataFrame, terminals: DataFrame) -> DataFrame:
    """Union blacklist rows with deduplicated terminal rows, filling missing columns with null."""
    blacklist_df = blacklist.selectExpr(f"'{BLACKLIST_FILES.name}' AS feed", "*")
    terminals_df = get_latest_valid_rows(terminals, TERMINALS.key).selectExpr(
        f"'{TERMINALS.feed}' AS feed", "*"
    )
    return blacklist_df.unionByName(terminals_df, allowMissingColumns=True)


def _select_feed_rows(df: DataFrame, feed: str) -> DataFrame:
    feed_df = df.where(f"startswith(file_name, '{feed}_')")
    return feed_df.selectExpr("*", f"{file_date('file_name')} AS file_date")


def _select_sheet_rows(sheet_rows: DataFrame, feed: str) -> DataFrame:
    return _select_feed_rows(
        sheet_rows.where(f"sheet_name = '{SHEETS[feed]}'"), feed
    ).selectExpr(
        "*", "array_join(cells, '') = '' AS blank", "to_json(cells) AS content"
    )


def _parse_and_validate(
    df: DataFrame, column_exprs: Mapping[str, str], reject_rules: Mapping[str, str]
) -> DataFrame:
    """Compute the typed columns and set ``verdict`` from the first matching reject rule."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in reject_rules.items()
    )
    verdict_expr = (
        f"CASE WHEN row_no = 1 OR blank THEN 'skipped' {when_clauses} ELSE 'good' END"
    )
    validated_df = (
        df.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in column_exprs.items())
        )
        .selectExpr("*", f"{verdict_expr} AS verdict")
        .selectExpr(
            "file_name",
            "row_no",
            "file_date",
            *column_exprs,
            "verdict",
            f"IF({IS_REJECTED}, content, NULL) AS content",
        )
    )
    return with_pushdown_barrier(validated_df).where("file_date IS NOT NULL")
