"""Irrelevant rows are not shuffled or retained, even with broadcast joins disabled."""

from collections import defaultdict

import pytest
from pyspark.sql import DataFrameWriter
from nightledger.fraud.rules import detect_fraud_events
from nightledger.inbox.parsing import TERMINAL_FILES
from nightledger.plans import loads
from nightledger.plans.nightly import load_all
from nightledger.plans.staging import Delivery
from nightledger.schemas import FEED_TABLES, TERMINALS
from nightledger.session import HOT_GROUP_ROWS_CONF
from nightledger.sources.tables import TableFolder
from tests.support import (
    ALWAYS_VALID,
    NOON,
    SECOND,
    assert_same_rows,
    march,
    transaction,
    write_tables,
)

SECONDS_PER_DAY = 86_400
NUM_KEYS = 1000
NUM_ROWS = 10 * NUM_KEYS


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", 2)
    return session


def capture_plan_row_counts(monkeypatch):
    """Record each plan node's output row count for subsequent Parquet writes, by node name."""
    row_counts = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def record_metrics(node):
        for metric in ("shuffleRecordsWritten", "numOutputRows"):
            if node.metrics().contains(metric):
                row_counts[node.nodeName()].append(node.metrics().apply(metric).value())
        for index in range(node.children().size()):
            record_metrics(node.children().apply(index))

    def count_and_write(writer, path):
        execution = writer._df._jdf.queryExecution()
        execution.toRdd().count()
        record_metrics(execution.executedPlan())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    return row_counts


def write_baseline_tables(folder, *extra_transactions, **extra_tables):
    """Write tables in which each card has its own holder and terminal and one transaction a day."""
    keys = range(NUM_KEYS)
    daily_rows = [
        transaction(str(n), n // NUM_KEYS * SECONDS_PER_DAY, *[str(n % NUM_KEYS)] * 2)
        for n in range(NUM_ROWS)
    ]
    return write_tables(
        folder,
        load_watermarks=[(feed, NOON) for feed in FEED_TABLES],
        fct_transactions=[*daily_rows, *extra_transactions],
        dim_cards_hist=[(f"{n} ", f"a{n}", *ALWAYS_VALID) for n in keys],
        dim_accounts_hist=[(f"a{n}", None, n, *ALWAYS_VALID) for n in keys],
        dim_clients_hist=[
            (n, "L", "F", "P", None, f"p{n}", None, None, *ALWAYS_VALID) for n in keys
        ],
        dim_terminals_hist=[
            (f"{n}", "POS", f"city {n}", None, *ALWAYS_VALID) for n in keys
        ],
        **extra_tables,
    )


def test_only_flagged_or_suspect_transactions_are_joined_to_holders(
    session, tmp_path, monkeypatch
):
    # Make some cards hot keys so that the lookup cannot reuse the window shuffle.
    session.conf.set(HOT_GROUP_ROWS_CONF, 320)
    blacklist_rows = [("p9", None, NOON, None)]
    data_dir = write_baseline_tables(
        tmp_path, transaction("x", 1, "5", "6"), fct_passport_blacklist=blacklist_rows
    )
    events_df = detect_fraud_events(TableFolder(session, data_dir))
    row_counts = capture_plan_row_counts(monkeypatch)
    events_df.write.parquet(str(tmp_path / "events"))

    # All transactions are shuffled twice: for the terminal join, then for the per-card windows.
    assert sum(count >= NUM_ROWS for count in row_counts["Exchange"]) == 2
    expected = [("p5", "3")] * 2 + [("p9", "1")] * 10
    assert_same_rows(events_df.select("passport", "event_type"), expected)


@pytest.mark.parametrize("days", [2, 65])
def test_unchanged_terminals_are_shuffled_once(session, tmp_path, monkeypatch, days):
    dates = [march(1) + day * SECONDS_PER_DAY * SECOND for day in range(days)]
    cities = {(date, n): f"city {n}" for date in dates for n in range(NUM_KEYS)}
    cities[dates[-1], 3] = "elsewhere"
    del cities[dates[-1], 4]
    sheet_rows = [
        (f"terminals_{date:%d%m%Y}.xlsx", "terminals", n + 2, [f"{n}", "POS", city])
        for (date, n), city in cities.items()
    ]
    tables = TableFolder(
        session, write_baseline_tables(tmp_path, inbox_sheet_rows=sheet_rows)
    )
    batches = Delivery.of(TERMINAL_FILES, TERMINAL_FILES.read(tables)).batches
    row_counts = capture_plan_row_counts(monkeypatch)
    new_versions_df = loads.build_terminal_versions(tables[TERMINALS.table], batches)

    assert sum(count > NUM_KEYS // 2 for count in row_counts["Exchange"]) == 1
    assert_same_rows(
        new_versions_df.select(
            "terminal_id", "terminal_city", "effective_from", "deleted_flg"
        ),
        [("3", "elsewhere", dates[-1], "N"), ("4", "city 4", dates[-1], "Y")],
    )
