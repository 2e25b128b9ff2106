"""Point-in-time lookups of cardholders and terminal locations.

A *holder* is a card version joined to a version of its account and a version of that account's
client. Overlapping or duplicate versions yield multiple holders; soft-deleted versions are included.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from nightledger.functions.text import full_name
from nightledger.functions.times import timestamp
from nightledger.operators.relational import aggregate, join_null_safe, semi_join
from nightledger.operators.sieve import bloom_semi_join, may_match, bloom_prefilter
from nightledger.operators.temporal import Versions, salt_lookup_chain
from nightledger.schemas import ACCOUNTS, CARDS, CLIENTS, FACT_TABLE, TERMINALS
from nightledger.session import run_in_parallel, is_broadcastable
from nightledger.sources.tables import TableSource
from nightledger.storage.scratch import materialize

_VALIDITY_COLUMNS = ("effective_from", "effective_to")

RowFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Holders:
    """The card, account and client histories, prepared for chained point-in-time joins."""

    cards: Versions
    accounts: Versions
    clients: Versions

    @classmethod
    def of(
        cls, tables: TableSource, transactions: DataFrame | None = None
    ) -> "Holders":
        """Prepare the histories, salted for ``transactions`` (default: the whole fact table)."""
        unsalted = cls.covering(tables)
        return cls(
            *_salt_versions(
                [unsalted.cards, unsalted.accounts, unsalted.clients],
                tables,
                transactions,
            )
        )

    @classmethod
    def covering(cls, tables: TableSource) -> "Holders":
        """Prepare the three histories without salting them for transaction skew."""
        tasks = [
            partial(Versions.covering, history.drop("deleted_flg"), key)
            for key, history in _get_holder_histories(tables).items()
        ]
        return cls(*run_in_parallel(tables.spark, tasks))

    def attach(self, transactions: DataFrame, how: str = "inner") -> DataFrame:
        """Return one row per transaction and holder; ``how="left"`` also keeps unmatched rows."""
        for versions in (self.cards, self.accounts, self.clients):
            transactions = versions.attach(transactions, "trans_date", how)
        return transactions

    def distinct(
        self,
        card: Sequence[str] = (),
        account: Sequence[str] = (),
        client: Sequence[str] = (),
    ) -> "Holders":
        """Keep only the join keys and the given attributes, deduplicated to avoid join fan-out."""
        return Holders(
            self.cards.distinct("account", *card),
            self.accounts.distinct("client_id", *account),
            self.clients.distinct(*client),
        )

    def with_accounts(self, row_filter: RowFilter) -> "Holders":
        """Filter the account versions and their cards, so that the first join drops the rest."""
        accounts = self.accounts.transform(row_filter)
        return replace(
            self,
            cards=_filter_versions_by_targets(self.cards, accounts),
            accounts=accounts,
        )

    def with_clients(self, row_filter: RowFilter) -> "Holders":
        """Filter the client versions, keeping only the accounts and cards linked to them."""
        clients = self.clients.transform(row_filter)
        accounts = _filter_versions_by_targets(self.accounts, clients)
        return Holders(
            _filter_versions_by_targets(self.cards, accounts), accounts, clients
        )


def get_terminal_versions(
    tables: TableSource, transactions: DataFrame | None = None
) -> Versions:
    """Return the terminal history, keyed by ``terminal`` to match the transactions' join key."""
    history = tables[TERMINALS.table].withColumnRenamed(TERMINALS.key, "terminal")
    return _salt_versions(
        [Versions.covering(history, "terminal")], tables, transactions
    )[0]


def get_terminal_cities(
    tables: TableSource, transactions: DataFrame | None = None
) -> Versions:
    """Return each terminal's ``city`` history, excluding null cities."""
    versions_with_city = get_terminal_versions(tables, transactions).transform(
        lambda df: df.where("terminal_city IS NOT NULL")
    )
    return versions_with_city.distinct("terminal_city AS city")


def get_latest_terminal_cities(tables: TableSource) -> Versions:
    """Return an as-of lookup with exactly one ``city`` per terminal from its first version on."""
    history = tables[TERMINALS.table].selectExpr(
        "terminal_id AS terminal", "terminal_city AS city", "effective_from"
    )
    return _salt_versions([Versions.latest_begun(history, "terminal", "city")], tables)[
        0
    ]


def with_latest_holder(transactions: DataFrame, tables: TableSource) -> DataFrame:
    """Add exactly one ``account``, ``client_id`` and ``passport_num`` using as-of joins.

    Each join picks the latest version that started at or before the transaction time.
    """
    value_column_by_key = {
        "card_num": "account",
        "account": "client_id",
        "client_id": "passport_num",
    }
    tasks = [
        partial(Versions.latest_begun, history, key, value_column_by_key[key])
        for key, history in _get_holder_histories(tables).items()
    ]
    for versions in _salt_versions(
        run_in_parallel(tables.spark, tasks), tables, transactions
    ):
        transactions = versions.attach(transactions, "trans_date", "left")
    return transactions


def get_cards_for_passports(tables: TableSource, passports: DataFrame) -> DataFrame:
    """Return the ``card_num`` of every card ever linked to one of ``passports.passport_num``."""
    keys = materialize(passports.select("passport_num"))
    for key, history in reversed(_get_holder_histories(tables).items()):
        keys = materialize(bloom_semi_join(history, keys).select(key))
    return keys


def prefilter_dimensions(tables: TableSource, transactions: DataFrame) -> TableSource:
    """Prune most cards, accounts and clients not referenced by a small batch of ``transactions``.

    A key keeps all its versions or none, so the transactions have the same holders as before.
    """
    cards = tables[CARDS.table]
    if is_broadcastable(cards) or transactions.count() >= cards.count():
        return tables
    cards = cards.where(may_match(transactions.select("card_num"), "trim(card_num)"))
    accounts = tables[ACCOUNTS.table].where(may_match(cards.select("account")))
    clients = tables[CLIENTS.table].where(
        may_match(accounts.select("client"), "client_id")
    )
    histories = {CARDS.table: cards, ACCOUNTS.table: accounts, CLIENTS.table: clients}
    return _TableOverlay(tables.spark, tables, histories)


@dataclass(frozen=True)
class _TableOverlay:
    """A table source that reads from ``replaced`` and falls back to ``base``."""

    spark: SparkSession
    base: TableSource
    replaced: Mapping[str, DataFrame]

    def __getitem__(self, name: str) -> DataFrame:
        return (self.replaced if name in self.replaced else self.base)[name]


def get_holders_as_of(tables: TableSource, as_of: datetime) -> DataFrame:
    """Return the distinct holders of every card at ``as_of``, excluding soft-deleted versions."""
    is_valid = f"deleted_flg = 'N' AND {timestamp(as_of)} BETWEEN effective_from AND effective_to"
    cards, accounts, clients = (
        history.where(is_valid)
        .drop(*_VALIDITY_COLUMNS, "deleted_flg", "fio")
        .distinct()
        for history in _get_holder_histories(tables).values()
    )
    return (
        cards.join(accounts, "account")
        .join(clients, "client_id")
        .selectExpr("card_num", "account", "valid_to", *clients.columns)
    )


def build_holder_timeline(holders: Holders) -> DataFrame:
    """Flatten the three histories into one row per card, holder and shared validity period."""
    holders = holders.distinct(
        account=["valid_to"], client=["passport_num", "passport_valid_to"]
    )
    card_accounts = holders.accounts.intersect(holders.cards.rows).distinct()
    return (
        holders.clients.intersect(card_accounts)
        .selectExpr(
            "card_num",
            "account",
            "valid_to",
            "client_id",
            "passport_num",
            "passport_valid_to",
            *_VALIDITY_COLUMNS,
        )
        .distinct()
    )


def find_unmatched_transactions(
    transactions: DataFrame, tables: TableSource
) -> DataFrame:
    """Find transactions with no holder or terminal version, and the reason each lookup failed."""
    missing_holders, missing_terminals = run_in_parallel(
        tables.spark,
        [
            partial(check, transactions, tables)
            for check in (_find_missing_holders, _find_missing_terminals)
        ],
    )
    return missing_holders.join(missing_terminals, "trans_id", "full")


def _find_missing_holders(transactions: DataFrame, tables: TableSource) -> DataFrame:
    """Find transactions with no holder.

    Transactions stream through hash joins first, so only the unmatched candidates are grouped.
    """
    holders = Holders.of(tables).distinct(
        ["true AS has_card"], ["true AS has_account"], ["true AS has_client"]
    )
    id_hash_expr = "xxhash64(trans_id) AS tag"
    card_transactions = transactions.selectExpr(
        "trans_id", "trans_date", "card_num", id_hash_expr
    )
    hash_join_holders = Holders(
        holders.cards.hashed(), holders.accounts.hashed(), holders.clients.hashed()
    )
    candidate_hashes = materialize(
        hash_join_holders.attach(card_transactions, "left")
        .where("has_client IS NULL")
        .select("tag")
    )
    candidates = holders.attach(
        bloom_prefilter(card_transactions, candidate_hashes), "left"
    )
    match_flag_exprs = (
        f"max({flag}) AS {flag}" for flag in ("has_card", "has_account", "has_client")
    )
    unmatched = aggregate(
        candidates, ["trans_id", "card_num"], *match_flag_exprs
    ).where("has_client IS NULL")
    reason_expr = """
        CASE WHEN card_num IS NULL THEN 'no_card'
             WHEN known IS NULL THEN 'unknown_card'
             WHEN has_card IS NULL THEN 'card_not_covered'
             WHEN has_account IS NULL THEN 'account_not_covered'
             ELSE 'client_not_covered' END"""
    known_cards = (
        tables[CARDS.table]
        .selectExpr("trim(card_num) AS card_num", "true AS known")
        .distinct()
    )
    return join_null_safe(unmatched, known_cards, ["card_num"], "left").selectExpr(
        "trans_id", f"{reason_expr} AS holder_gap"
    )


def _find_missing_terminals(transactions: DataFrame, tables: TableSource) -> DataFrame:
    terminal_versions = (
        get_terminal_versions(tables).distinct("true AS covered").hashed()
    )
    terminal_transactions = transactions.select("trans_id", "trans_date", "terminal")
    unmatched = terminal_versions.attach(
        terminal_transactions, "trans_date", "left"
    ).where("covered IS NULL")
    reason_expr = """
        CASE WHEN terminal IS NULL THEN 'no_terminal'
             WHEN known IS NULL THEN 'unknown_terminal'
             ELSE 'terminal_not_covered' END"""
    known_terminals = tables[TERMINALS.table].selectExpr(
        "terminal_id AS terminal", "true AS known"
    )
    return join_null_safe(
        unmatched, known_terminals.distinct(), ["terminal"], "left"
    ).selectExpr("trans_id", f"{reason_expr} AS terminal_gap")


def _salt_versions(
    lookup_chain: Sequence[Versions],
    tables: TableSource,
    transactions: DataFrame | None = None,
) -> list[Versions]:
    return salt_lookup_chain(
        lookup_chain,
        tables[FACT_TABLE] if transactions is None else transactions,
        "trans_date",
    )


def _get_holder_histories(tables: TableSource) -> dict[str, DataFrame]:
    """Return the card, account and client histories by join key, in join order.

    Card numbers are trimmed because the bank pads them with spaces.
    """
    scd2_columns = (*_VALIDITY_COLUMNS, "deleted_flg")
    return {
        "card_num": tables[CARDS.table].selectExpr(
            "trim(card_num) AS card_num", "account", *scd2_columns
        ),
        "account": tables[ACCOUNTS.table].selectExpr(
            "account", "valid_to", "client AS client_id", *scd2_columns
        ),
        "client_id": tables[CLIENTS.table].selectExpr(
            "client_id",
            f"{full_name('last_name', 'first_name', 'patronymic')} AS fio",
            "passport_num",
            "passport_valid_to",
            "phone",
            *scd2_columns,
        ),
    }


def _filter_versions_by_targets(versions: Versions, targets: Versions) -> Versions:
    """Semi-join ``versions`` to ``targets``, whose keys are heavily duplicated only if skewed."""
    target_keys = targets.rows.select(targets.key)
    if targets.crowded is None:
        return versions.transform(lambda df: df.join(target_keys, targets.key, "semi"))
    return versions.transform(lambda df: semi_join(df, target_keys))
