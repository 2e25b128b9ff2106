"""Test that single-pass loads match sequential batch loads and are idempotent and restartable."""

from pathlib import Path

import pytest

from nightledger.duckdb_sql import expand_references, load_statement
from nightledger.functions.times import MAX_TIMESTAMP, MIN_TIMESTAMP
from nightledger.histories.audits import find_invalid_history_keys
from nightledger.operators import scd2
from nightledger.plans import loads, nightly, queries
from nightledger.plans.trial import create_empty_sandbox, create_sandbox_warehouse
from nightledger.schemas import ACCOUNTS, BANK_DIMENSIONS, CARDS, TARGET_SCHEMAS
from nightledger.sources.tables import TableFolder
from tests import day_by_day
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    ALWAYS_VALID,
    NOON,
    SECOND,
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    make_df,
    march,
    transaction,
    write_tables,
)

RESULT_TABLES = (*TARGET_SCHEMAS, "rep_fraud", "quarantine")


@pytest.fixture(scope="module")
def inputs(spark, odd_dir):
    return TableFolder(spark, odd_dir)


@pytest.fixture(scope="module")
def first_run(spark, odd_dir, inputs):
    """Return the warehouse and its snapshot after one nightly run."""
    warehouse = create_sandbox_warehouse(spark, odd_dir)
    nightly.run_nightly(warehouse, inputs, inputs, march(15))
    return warehouse, warehouse.snapshot()


@pytest.mark.parametrize("seed", [3, 4])
def test_single_pass_loads_match_sequential_loads(any_spark, tmp_path, seed):
    table_rows = generate_edge_case_tables(seed)
    data_dir = write_tables(tmp_path, **table_rows)
    transactions, blacklist, terminals, watermarks = (
        connect_duckdb(data_dir).execute(load_statement(name)).fetchall()
        for name in (
            "stage_transactions",
            "stage_blacklist",
            "stage_terminals",
            "feed_watermarks",
        )
    )
    watermarks = dict(watermarks)
    expected = {
        "fct_transactions": day_by_day.upsert_transactions(
            table_rows["fct_transactions"], transactions, watermarks["transactions"]
        ),
        "fct_passport_blacklist": day_by_day.touch_blacklist(
            table_rows["fct_passport_blacklist"], blacklist
        ),
        "dim_terminals_hist": day_by_day.apply_snapshots(
            table_rows["dim_terminals_hist"], terminals, watermarks["terminals"]
        ),
    } | {
        dimension.table: day_by_day.apply_changes(
            table_rows[dimension.table],
            table_rows[dimension.bank_table],
            watermarks[dimension.feed],
        )
        for dimension in BANK_DIMENSIONS
    }

    warehouse = create_sandbox_warehouse(any_spark, data_dir)
    tables = TableFolder(any_spark, data_dir)
    nightly.load_all(warehouse, tables, tables)
    for name, rows in expected.items():
        assert_same_rows(warehouse[name], rows)


def test_run_archives_inbox_and_records_rejected_rows_and_files(
    spark, first_run, inputs, odd_dir
):
    warehouse, snapshot = first_run
    archive = min(Path(warehouse.location.removeprefix("file:"), "archive").iterdir())
    assert_same_rows(
        TableFolder(spark, str(archive))["inbox_lines"], inputs["inbox_lines"]
    )
    quarantine = snapshot["quarantine"]
    assert_matches_sql(
        quarantine.drop("content"), odd_dir, load_statement("inbox_quarantine")
    )
    assert quarantine.where("content IS NULL").isEmpty()
    refused_files_sql = """
        SELECT feed, file_name, file_date, last_update
        FROM $inbox_routing JOIN $duplicate_load_guard USING (feed, file_date) WHERE NOT accepted
    """
    assert_matches_sql(
        snapshot["refused_files"], odd_dir, expand_references(refused_files_sql)
    )


def test_nightly_run_is_idempotent(first_run, inputs):
    warehouse, snapshot = first_run
    nightly.run_nightly(warehouse, inputs, inputs, march(16))
    for name in RESULT_TABLES:
        assert_same_rows(warehouse[name], snapshot[name])


def test_initial_load_produces_valid_histories(spark, sample_dir):
    warehouse = create_empty_sandbox(spark)
    tables = TableFolder(spark, sample_dir)
    nightly.load_all(warehouse, tables, tables)
    assert not find_invalid_history_keys(tables).isEmpty()
    assert find_invalid_history_keys(warehouse.snapshot()).isEmpty()


def test_keys_are_soft_deleted_only_once(spark, odd_dir, inputs):
    warehouse = create_sandbox_warehouse(spark, odd_dir)
    first, second = (
        loads.load_bank_deletes(warehouse, inputs, march(day)) for day in (15, 16)
    )
    assert not all(versions.isEmpty() for versions in first.values())
    assert all(versions.isEmpty() for versions in second.values())


def test_rebuild_history_is_idempotent(inputs):
    source_df = inputs[ACCOUNTS.bank_table]
    rebuilt_df = scd2.rebuild_history(inputs[ACCOUNTS.table], ACCOUNTS, source_df)
    assert_same_rows(scd2.rebuild_history(rebuilt_df, ACCOUNTS, source_df), rebuilt_df)


def test_noop_change_creates_version_only_with_keep_unchanged(spark):
    history = make_df(spark, [("c", "a", *ALWAYS_VALID)], CARDS.table)
    changes = make_df(spark, [("c", "a", march(1), None)], CARDS.bank_table)
    assert_same_rows(scd2.apply_changes(history, changes, CARDS), history)
    assert_same_rows(
        scd2.apply_changes(history, changes, CARDS, keep_unchanged=True),
        [
            ("c", "a", MIN_TIMESTAMP, march(1) - SECOND, "N"),
            ("c", "a", march(1), MAX_TIMESTAMP, "N"),
        ],
    )


def test_missing_key_is_soft_deleted_once_then_restored(spark):
    rows = [(march(1), "c", "a"), (march(2), "c", None), (march(7), "c", None)]
    snapshots = make_df(
        spark, rows, "file_date timestamp_ntz, card_num string, account string"
    )
    dates = [march(day) for day in (1, 2, 4, 5, 7)]
    assert_same_rows(
        scd2.apply_snapshots(make_df(spark, [], CARDS.table), snapshots, dates, CARDS),
        [
            ("c", "a", march(1), march(2) - SECOND, "N"),
            ("c", None, march(2), march(4) - SECOND, "N"),
            ("c", None, march(4), march(7) - SECOND, "Y"),
            ("c", None, march(7), MAX_TIMESTAMP, "N"),
        ],
    )


def test_sample_snapshot_load_matches_sequential_loads(spark, sample_dir):
    history, snapshots, watermarks = (
        connect_duckdb(sample_dir)
        .execute(expand_references(f"FROM {source}"))
        .fetchall()
        for source in ("dim_terminals_hist", "$stage_terminals", "$feed_watermarks")
    )
    expected = day_by_day.apply_snapshots(
        history, snapshots, dict(watermarks)["terminals"]
    )
    assert_same_rows(queries.load_terminals(spark, sample_dir), expected)


def test_terminal_soft_delete_copies_latest_open_version(spark, tmp_path):
    def make_sheet_row(day, row_no, terminal, city):
        return (
            f"terminals_0{day}032024.xlsx",
            "terminals",
            row_no,
            [terminal, "POS", city],
        )

    offset_seconds = (march(3) - NOON) // SECOND
    data_dir = write_tables(
        tmp_path,
        dim_terminals_hist=[
            ("t", "POS", "Old", None, *ALWAYS_VALID),
            ("t", "POS", "New", None, NOON, MAX_TIMESTAMP, "N"),
            ("u", "POS", "New", None, *ALWAYS_VALID),
        ],
        inbox_sheet_rows=[
            make_sheet_row(1, 2, "t", "Old"),
            make_sheet_row(1, 3, "u", "New"),
            make_sheet_row(2, 2, "u", "New"),
        ],
        fct_transactions=[
            transaction(name, offset_seconds, terminal=name) for name in "tu"
        ],
        dim_cards_hist=[("c", "a", *ALWAYS_VALID)],
        dim_accounts_hist=[("a", None, 1, *ALWAYS_VALID)],
        dim_clients_hist=[(1, "L", "F", None, None, "p", None, None, *ALWAYS_VALID)],
    )
    warehouse = create_sandbox_warehouse(spark, data_dir)
    tables = TableFolder(spark, data_dir)
    nightly.run_nightly(warehouse, tables, tables, march(15))
    history = warehouse["dim_terminals_hist"]
    tombstone = ("t", "POS", "New", None, march(2), MAX_TIMESTAMP, "Y")
    assert tombstone in assert_matches_sql(
        history, data_dir, load_statement("load_terminals")
    )
    assert warehouse["rep_fraud"].isEmpty()
