"""The warehouse's data model: table schemas, versioned dimensions and feeds."""

from dataclasses import dataclass

from nightledger.functions.text import file_date
from nightledger.functions.times import day_of, month_of

FACT_TABLE = "fct_transactions"
# Latest values of the transactions updated since the fact table was last compacted.
CORRECTIONS_TABLE = "fct_transactions_corrected"
# Log tables that every load appends to.
LOG_TABLES = ("quarantine", "refused_files", "inbox_ledger")
# SQL expression for the last-modified time of a bank table row.
CHANGE_TIME = "coalesce(update_dt, create_dt)"

_CARD_SCHEMA = "card_num string, account string"
_ACCOUNT_SCHEMA = "account string, valid_to timestamp_ntz, client bigint"
_CLIENT_SCHEMA = (
    "client_id bigint, last_name string, first_name string, patronymic string, "
    "date_of_birth date, passport_num string, passport_valid_to timestamp_ntz, phone string"
)
_TERMINAL_SCHEMA = "terminal_id string, terminal_type string, terminal_city string, terminal_address string"
_AUDIT_SCHEMA = "create_dt timestamp_ntz, update_dt timestamp_ntz"
_TRANSACTION_SCHEMA = (
    "trans_id string, trans_date timestamp_ntz, card_num string, oper_type string, "
    f"amt decimal(18,2), oper_result string, terminal string, {_AUDIT_SCHEMA}"
)
_VALIDITY_SCHEMA = (
    "effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg string"
)

INPUT_SCHEMAS = {
    "inbox_lines": "file_name string, line_no bigint, line_text string",
    "inbox_sheet_rows": "file_name string, sheet_name string, row_no bigint, cells array<string>",
    "bank_cards": f"{_CARD_SCHEMA}, {_AUDIT_SCHEMA}",
    "bank_accounts": f"{_ACCOUNT_SCHEMA}, {_AUDIT_SCHEMA}",
    "bank_clients": f"{_CLIENT_SCHEMA}, {_AUDIT_SCHEMA}",
}

TARGET_SCHEMAS = {
    FACT_TABLE: _TRANSACTION_SCHEMA,
    "fct_passport_blacklist": f"passport_num string, entry_dt date, {_AUDIT_SCHEMA}",
    "dim_terminals_hist": f"{_TERMINAL_SCHEMA}, {_VALIDITY_SCHEMA}",
    "dim_cards_hist": f"{_CARD_SCHEMA}, {_VALIDITY_SCHEMA}",
    "dim_accounts_hist": f"{_ACCOUNT_SCHEMA}, {_VALIDITY_SCHEMA}",
    "dim_clients_hist": f"{_CLIENT_SCHEMA}, {_VALIDITY_SCHEMA}",
    "load_watermarks": "feed string, last_update timestamp_ntz",
}

OUTPUT_SCHEMAS = {
    CORRECTIONS_TABLE: f"{_TRANSACTION_SCHEMA}, stored_in int",
    "rep_fraud": (
        "event_dt timestamp_ntz, passport string, fio string, phone string, "
        "event_type string, report_dt timestamp_ntz"
    ),
    "quarantine": "feed string, file_name string, row_no bigint, reason string, content string",
    "refused_files": (
        "feed string, file_name string, file_date timestamp_ntz, last_update timestamp_ntz"
    ),
    "inbox_ledger": (
        "run_dt timestamp_ntz, file_name string, feed string, file_date timestamp_ntz, "
        "status string, good_rows bigint, bad_rows bigint"
    ),
    "alerts_documents": (
        "trans_id string, event_type string, client_id bigint, event_dt timestamp_ntz"
    ),
    "alerts_two_cities": "trans_id string, card_num string, trans_date timestamp_ntz",
    "alerts_amount_probing": (
        "trans_id string, card_num string, trans_date timestamp_ntz, first_reject_dt timestamp_ntz"
    ),
}

SCHEMAS = INPUT_SCHEMAS | TARGET_SCHEMAS | OUTPUT_SCHEMAS

# Sheet to read for each feed delivered as workbooks.
SHEETS = {"passport": "blacklist", "terminals": "terminals"}

# Columns overwritten when a transaction ID is redelivered.
TRANSACTION_ATTRIBUTES = (
    "trans_date",
    "card_num",
    "oper_type",
    "amt",
    "oper_result",
    "terminal",
)


@dataclass(frozen=True)
class Dimension:
    """A type 2 slowly changing dimension (SCD2): its feed, business key and tracked attributes."""

    feed: str
    key: str
    attributes: tuple[str, ...]

    @property
    def table(self) -> str:
        """Name of the history table."""
        return f"dim_{self.feed}_hist"

    @property
    def bank_table(self) -> str:
        """Name of the source table, for the dimensions that come from the bank."""
        return f"bank_{self.feed}"

    @property
    def columns(self) -> tuple[str, ...]:
        """Columns of the history table, in order."""
        return (
            self.key,
            *self.attributes,
            "effective_from",
            "effective_to",
            "deleted_flg",
        )


TERMINALS = Dimension(
    "terminals", "terminal_id", ("terminal_type", "terminal_city", "terminal_address")
)
CARDS = Dimension("cards", "card_num", ("account",))
ACCOUNTS = Dimension("accounts", "account", ("valid_to", "client"))
CLIENTS = Dimension(
    "clients",
    "client_id",
    (
        "last_name",
        "first_name",
        "patronymic",
        "date_of_birth",
        "passport_num",
        "passport_valid_to",
        "phone",
    ),
)
BANK_DIMENSIONS = (CARDS, ACCOUNTS, CLIENTS)
DIMENSIONS = (TERMINALS, *BANK_DIMENSIONS)

# Each feed has one watermark and one target table.
FEED_TABLES = {
    "transactions": "fct_transactions",
    "passport": "fct_passport_blacklist",
    **{dimension.feed: dimension.table for dimension in DIMENSIONS},
}

# SQL partition expression for each table that grows over time.
PARTITION_EXPRS = {
    FACT_TABLE: month_of("trans_date"),
    CORRECTIONS_TABLE: "stored_in",
    **{dimension.table: month_of("effective_to") for dimension in DIMENSIONS},
    "rep_fraud": month_of("event_dt"),
    "quarantine": month_of(file_date("file_name")),
    "refused_files": month_of("file_date"),
    "inbox_ledger": month_of("run_dt"),
    "alerts_documents": month_of("event_dt"),
    **dict.fromkeys(
        ("alerts_two_cities", "alerts_amount_probing"), day_of("trans_date")
    ),
    "journal_alerts_two_cities": day_of("trans_date"),
    "journal_alerts_amount_probing": day_of("trans_date"),
    **{f"journal_{feed}": day_of("file_date") for feed in ("transactions", *SHEETS)},
    **{
        f"journal_{dimension.feed}": day_of(CHANGE_TIME)
        for dimension in BANK_DIMENSIONS
    },
}
