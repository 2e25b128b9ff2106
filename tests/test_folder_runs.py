"""Test that loads from an inbox directory record every file's status. All data is synthetic."""

import gzip

import pytest

from nightledger.duckdb_sql import load_statement
from nightledger.functions.times import MAX_TIMESTAMP, MIN_TIMESTAMP
from nightledger.plans.nightly import load_all, run_nightly
from nightledger.plans.trial import create_sandbox_warehouse
from nightledger.schemas import SHEETS
from nightledger.sources.day_files import FolderInbox
from nightledger.sources.tables import TableFolder
from tests.day_files import build_rows_xml, write_inbox, write_workbook
from tests.support import (
    ALWAYS_VALID,
    assert_matches_sql,
    assert_same_rows,
    march,
    write_tables,
)

HEADER = b"id;time;amount;card;type;result;terminal\n"


def make_transaction_file(trans_id):
    return (
        HEADER
        + f"{trans_id};2024-03-02 10:00:00;1;c;PAYMENT;SUCCESS;a\nbad line\n".encode()
    )


# File name -> (content, first run status, second run status). Some files are deliberately corrupt.
FILES = {
    "transactions_02032024.txt": (make_transaction_file("plain"), "loaded", "refused"),
    "transactions_at 10:30 {a,b}_02032024": (
        make_transaction_file("colon"),
        "loaded",
        "refused",
    ),
    "transactions_packed_02032024.gz": (
        gzip.compress(make_transaction_file("gzip")),
        "loaded",
        "refused",
    ),
    "transactions_plain_02032024.gz": (
        make_transaction_file("not gzip"),
        "loaded",
        "refused",
    ),
    "transactions_cut_03032024.gz": (
        gzip.compress(HEADER)[:20],
        "unreadable",
        "unreadable",
    ),
    "transactions_04032024.txt": (b"", "loaded", "loaded"),
    "transactions_05032024.txt": (HEADER, "loaded", "loaded"),
    "transactions_backup.gz": (b"plain text", "ignored", "ignored"),
    "transactions_copy 10:30.txt": (
        make_transaction_file("misnamed"),
        "bad_date",
        "bad_date",
    ),
    "notes 10:30.txt": (b"text", "unknown_feed", "unknown_feed"),
    "_hidden": (b"", "ignored", "ignored"),
    "terminals_28022024.xlsx": (b"not a workbook", "refused", "refused"),
    "terminals_a_02032024.csv": (b"id\na;POS;A\n", "loaded", "refused"),
    "terminals_b_02032024.CSV": (b"id\nb;POS;B\n", "loaded", "refused"),
    "terminals_a_03032024.csv": (b"id\na;POS;A\n", "held_back", "held_back"),
    "terminals_b_03032024.xlsx": (b"PK\x03\x04 cut off", "unreadable", "unreadable"),
    "terminals_a_04032024.csv": (b"id\na;POS;A\n", "held_back", "held_back"),
    "terminals_b_04032024.csv": (b"", "unreadable", "unreadable"),
    "passport_a_02032024.txt": (
        b"date;passport\n2024-03-01;lost\n",
        "unreadable",
        "unreadable",
    ),
    "passport_b_02032024.dat": (None, "loaded", "loaded"),
}


@pytest.fixture(scope="module")
def inbox(spark, tmp_path_factory):
    inbox_dir = tmp_path_factory.mktemp("inbox")
    for name, (content, *_) in FILES.items():
        if content is None:
            write_workbook(
                inbox_dir / name,
                "blacklist",
                build_rows_xml([], ["2024-03-01", "p"], ["x"]),
            )
        else:
            (inbox_dir / name).write_bytes(content)
    return FolderInbox(spark, str(inbox_dir))


@pytest.fixture(scope="module")
def stored_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("stored"),
        dim_terminals_hist=[
            (name, "POS", name.upper(), None, *ALWAYS_VALID) for name in "ab"
        ],
        load_watermarks=[("terminals", march(1)), ("transactions", march(1))],
    )


@pytest.fixture(scope="module")
def after_two_nights(spark, inbox, stored_dir):
    warehouse = create_sandbox_warehouse(spark, stored_dir)
    run_nightly(warehouse, inbox, TableFolder(spark, stored_dir), march(15))
    load_all(warehouse, inbox, None, march(16))
    return warehouse.snapshot()


def test_every_file_has_a_status_in_every_run(after_two_nights):
    assert_same_rows(
        after_two_nights["inbox_ledger"].select("run_dt", "file_name", "status"),
        [
            (march(day), name, status)
            for name, (_, *statuses) in FILES.items()
            for day, status in enumerate(statuses, 15)
        ],
    )


def test_only_loaded_files_have_row_counts(after_two_nights):
    for row in after_two_nights["inbox_ledger"].collect():
        counts = (row.good_rows, row.bad_rows)
        if row.status != "loaded":
            assert counts == (None, None)
        elif row.file_date > march(2):
            assert counts == (0, 0)
        else:
            assert counts == (1, 0 if row.feed == "terminals" else 1)


def test_loads_files_with_unusual_names_and_extensions(after_two_nights):
    ids = [(name,) for name in ("plain", "colon", "gzip", "not gzip")]
    assert_same_rows(after_two_nights["fct_transactions"].select("trans_id"), ids)
    assert_same_rows(
        after_two_nights["fct_passport_blacklist"].select("passport_num"), [("p",)]
    )


def test_unreadable_file_does_not_delete_terminals(after_two_nights):
    unchanged = [
        (name, "POS", name.upper(), None, MIN_TIMESTAMP, MAX_TIMESTAMP, "N")
        for name in "ab"
    ]
    assert_same_rows(after_two_nights["dim_terminals_hist"], unchanged)
    assert after_two_nights.watermarks["terminals"] == march(2)


def test_refused_file_is_recorded_without_being_opened(after_two_nights):
    refused_df = after_two_nights["refused_files"].where(
        "file_name = 'terminals_28022024.xlsx'"
    )
    assert_same_rows(refused_df.select("last_update"), [(march(1),), (march(2),)])


def test_nightly_run_from_files_matches_reference_sql(spark, sample_dir, tmp_path):
    tables = TableFolder(spark, sample_dir)
    warehouse = create_sandbox_warehouse(spark, sample_dir)
    lines, sheet_rows = (
        tables[name].collect() for name in ("inbox_lines", "inbox_sheet_rows")
    )
    write_inbox(tmp_path, lines, sheet_rows, SHEETS)
    run_nightly(warehouse, FolderInbox(spark, str(tmp_path)), tables, march(15))
    for table, query_name in {
        "rep_fraud": "nightly_run",
        "fct_transactions": "load_transactions",
        "fct_passport_blacklist": "load_passport_blacklist",
        "dim_terminals_hist": "load_terminals",
    }.items():
        assert_matches_sql(warehouse[table], sample_dir, load_statement(query_name))
    names = [(file.name,) for file in tmp_path.iterdir()]
    assert_same_rows(warehouse["inbox_ledger"].select("file_name"), names)
