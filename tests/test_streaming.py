"""Streaming results match batch results regardless of row order, micro-batching or restarts."""

from collections import defaultdict
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest

from nightledger.duckdb_sql import load_statement
from nightledger.plans.trial import create_sandbox_warehouse
from nightledger.schemas import CLIENTS
from nightledger.session import run_in_parallel
from nightledger.sources.tables import TableFolder
from nightledger.streaming import alerts, loads
from nightledger.streaming.commits import journaled
from tests.support import (
    NOON,
    SECOND,
    assert_matches_sql,
    march,
    transaction,
    write_rows,
    write_tables,
)

# Maps each reference SQL statement to its stream's (start function, source table, target table).
STREAMS = {
    "load_transactions": (loads.start_transactions, "inbox_lines", "fct_transactions"),
    "load_passport_blacklist": (
        loads.start_blacklist,
        "inbox_sheet_rows",
        "fct_passport_blacklist",
    ),
    "load_terminals": (loads.start_terminals, "inbox_sheet_rows", "dim_terminals_hist"),
    "load_clients": (
        partial(loads.start_bank_changes, dimension=CLIENTS),
        "bank_clients",
        "dim_clients_hist",
    ),
    "document_alerts": (
        alerts.start_document_alerts,
        "fct_transactions",
        alerts.DOCUMENT_ALERTS,
    ),
    "two_city_hits": (
        alerts.start_two_city_alerts,
        "fct_transactions",
        alerts.TWO_CITY_ALERTS,
    ),
    "probing_hits": (
        alerts.start_probing_alerts,
        "fct_transactions",
        alerts.PROBING_ALERTS,
    ),
}


class MicroBatchSource:
    """A streaming source table in which each added file becomes one micro-batch."""

    def __init__(self, spark, folder, table):
        self._folder = Path(folder) / f"{table}.parquet"
        self._table = table
        self._folder.mkdir()
        self.stream = TableFolder(spark, str(folder)).stream(
            table, maxFilesPerTrigger="1"
        )

    def add(self, rows):
        file_index = len(list(self._folder.iterdir()))
        write_rows(self._folder / f"{file_index}.parquet", rows, self._table)


def test_out_of_order_snapshots_match_batch_result(spark, odd_rows, odd_dir, tmp_path):
    source = MicroBatchSource(spark, tmp_path, "inbox_sheet_rows")
    warehouse = create_sandbox_warehouse(spark, odd_dir)
    for file_dates in (
        ["28022024"],
        ["01032024"],
        ["10032024"],
        ["29022024", "02032024"],
    ):
        source.add(
            [
                row
                for row in odd_rows["inbox_sheet_rows"]
                if row[0][-13:-5] in file_dates
            ]
        )
        loads.start_terminals(warehouse, source.stream).awaitTermination()
    assert_matches_sql(
        warehouse["dim_terminals_hist"], odd_dir, load_statement("load_terminals")
    )


def test_late_transaction_retracts_probing_alert(spark, empty_dir, tmp_path):
    source = MicroBatchSource(spark, tmp_path, "fct_transactions")
    warehouse = create_sandbox_warehouse(spark, empty_dir)

    def process_and_get_alerts(*rows):
        source.add(rows)
        alerts.start_probing_alerts(warehouse, source.stream).awaitTermination()
        return [row.trans_id for row in warehouse[alerts.PROBING_ALERTS].collect()]

    rejects = [transaction(f"r{n}", 600 + n, result="REJECT") for n in range(3)]
    assert process_and_get_alerts(transaction("success", 1790), *rejects[1:]) == []
    assert process_and_get_alerts(rejects[0]) == ["success"]
    assert process_and_get_alerts(transaction("late", 700, result="TIMEOUT")) == []


def make_half_day_batch(source_table, day, half):
    """Return the rows for one of a day's two batches. All days use the same keys."""
    time = march(day, 6 + half)
    file_date = f"{day:02}032024"
    return {
        "inbox_lines": [
            (f"transactions_{file_date}", half + 2, f"id;{time};{half};c;;;t")
        ],
        "inbox_sheet_rows": [
            (f"terminals_{file_date}", "terminals", half + 2, [f"t{half}", str(day)])
        ],
        "bank_clients": [
            (1, str(time), *[None] * 6, time - timedelta(hours=2 * half), None)
        ],
        "fct_transactions": [transaction(str(time), (time - NOON) // SECOND)],
    }[source_table]


def test_journal_rows_read_per_batch_are_bounded(spark, tmp_path, monkeypatch):
    statement_names = (
        "load_transactions",
        "load_terminals",
        "load_clients",
        "probing_hits",
    )
    row_counts = defaultdict(list)

    def read_and_count_journal(change, name, days):
        journal_df = journaled(change, name, days)
        row_counts[name].append(0 if journal_df is None else journal_df.count())
        return journal_df

    def run_and_verify_stream(statement_name):
        start_stream, source_table, target_table = STREAMS[statement_name]
        batches = [
            make_half_day_batch(source_table, day, half)
            for day in range(1, 5)
            for half in range(2)
        ]
        data_dir = write_tables(
            tmp_path / statement_name / "all", **{source_table: sum(batches, [])}
        )
        source = MicroBatchSource(spark, tmp_path / statement_name, source_table)
        warehouse = create_sandbox_warehouse(spark, data_dir)
        for batch in batches:
            source.add(batch)
            start_stream(warehouse, source.stream).awaitTermination()
        assert_matches_sql(
            warehouse[target_table], data_dir, load_statement(statement_name)
        )

    for module in (loads, alerts):
        monkeypatch.setattr(module, "journaled", read_and_count_journal)
    run_in_parallel(
        spark, [partial(run_and_verify_stream, name) for name in statement_names]
    )
    assert [max(counts) for counts in row_counts.values()] == [1] * len(statement_names)
