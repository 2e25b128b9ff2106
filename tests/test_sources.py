"""Tests for on-disk daily files, workbooks and the bank's JDBC options. All data is synthetic."""

import gzip
from pathlib import Path

import pytest
from nightledger.functions.times import MIN_TIMESTAMP
from nightledger.inbox.parsing import FILE_FEEDS, TRANSACTION_FILES
from nightledger.plans.nightly import ingest
from nightledger.plans.trial import create_empty_sandbox
from nightledger.sources.bank import JdbcBank
from nightledger.sources.day_files import FolderInbox
from tests.day_files import build_rows_xml, write_workbook
from tests.support import assert_same_rows, connect_duckdb, march


@pytest.fixture
def folder(tmp_path):
    path = tmp_path / "day files"
    path.mkdir()
    return path


def test_lines_are_numbered_across_file_splits(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    lines_by_file = {
        "transactions_01032024.txt": [f"строка {n}" * (n % 4) for n in range(300)],
        "transactions_a b+[é]%_02032024.txt": ["header", "a\rb", "same", "same"],
    }
    for (name, lines), line_ending in zip(
        lines_by_file.items(), ("\n", "\r\n"), strict=True
    ):
        (folder / name).write_bytes(line_ending.join(lines).encode("utf-8-sig"))
    (folder / "notes.txt").write_text("not a day file")
    assert_same_rows(
        FolderInbox(session, str(folder)).open_feed("transactions").rows,
        [
            (name, n, line)
            for name, lines in lines_by_file.items()
            for n, line in enumerate(lines, 1)
        ],
    )


def test_csv_sheet_is_read_in_splits_without_loading_whole_file(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    session.conf.set("spark.sql.sources.binaryFile.maxLength", 700)
    lines = [f"t{n};;Омск ;" * (n % 3) for n in range(300)]
    (folder / "terminals_01032024.csv").write_bytes(
        "\r\n".join(lines).encode("utf-8-sig")
    )
    rows_df = FolderInbox(session, str(folder)).open_feed("terminals").rows
    expected = [(n, line.split(";")) for n, line in enumerate(lines, 1)]
    assert sorted(rows_df.select("row_no", "cells").collect()) == expected


def test_csv_sheet_format_is_detected_from_content(spark, folder):
    write_workbook(
        folder / "passport_book_01032024.csv",
        "blacklist",
        build_rows_xml(["a", "book"]),
    )
    (folder / "passport_gzip_01032024.csv").write_bytes(gzip.compress(b"a;gzip\n"))
    (folder / "passport_text: 1_01032024.csv").write_bytes(b"a;text\n")
    # Simulate a corrupt file with invalid UTF-8.
    (folder / "passport_wrong_01032024.csv").write_bytes(b"a;wrong\n\xff;\n")
    feed = FolderInbox(spark, str(folder)).open_feed("passport")
    cells = sorted(row.cells for row in feed.rows.collect())
    assert cells == [["a", "book"], ["a", "gzip"], ["a", "text"]]
    assert [file.status for file in sorted(feed.files.collect())] == ["read"] * 3 + [
        "unreadable"
    ]


def test_title_rows_are_skipped(spark, folder):
    (folder / "transactions_01032024.txt").write_text("title\nheader\nline\n")
    lines_df = (
        FolderInbox(spark, str(folder), title_rows=1).open_feed("transactions").rows
    )
    assert_same_rows(lines_df.drop("file_name"), [(1, "header"), (2, "line")])


def test_every_file_is_archived_unchanged(spark, folder, tmp_path):
    contents = {
        "transactions_01032024.txt": b"\xef\xbb\xbfa\r\n",
        "_odd %20.gz": b"\xff",
        "empty": b"",
    }
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    inbox = FolderInbox(spark, str(folder))
    ingest(
        create_empty_sandbox(spark), inbox, [TRANSACTION_FILES], str(tmp_path / "архив")
    )
    [archive_dir] = (tmp_path / "архив").iterdir()
    for directory in (folder, archive_dir):
        assert {
            file.name: file.read_bytes() for file in directory.iterdir()
        } == contents


def test_archive_supports_hadoop_only_file_systems(spark, folder, tmp_path):
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.shared.link./mounted", tmp_path.as_uri())
    (folder / "notes.txt").write_text("text")
    FolderInbox(session, str(folder)).archive("viewfs://shared/mounted/copy")
    assert (tmp_path / "copy" / "notes.txt").read_text() == "text"


def test_empty_folder_returns_no_rows(spark, folder, tmp_path):
    inbox = FolderInbox(spark, str(folder))
    warehouse = create_empty_sandbox(spark)
    assert all(
        df.isEmpty() for df in ingest(warehouse, inbox, FILE_FEEDS, str(tmp_path))
    )


def test_workbook_cells_are_read_as_strings_by_position(spark, folder):
    rows_xml = """
        <row r="2"><c r="A2" s="1"><v>45352</v></c><c r="B2" t="s"><v>1</v></c></row>
        <row r="5"><c r="B5" s="2"><v>45352.5</v></c><c r="D5" s="3"><v>7</v></c><c r="E5"/></row>
        <row><c t="str"><f>A1</f><v> as is </v></c><c><v>4.5E9</v></c><c><v>12.0</v></c></row>
    """
    shared_strings_xml = "<si><t>unused</t></si><si><r><t>Ом</t></r><r><t>ск</t></r><rPh><t>hint</t></rPh></si>"
    write_workbook(
        folder / "passport_01032024.xlsx", "blacklist", rows_xml, shared_strings_xml
    )
    (folder / "passport_undated.xlsx").write_text("misnamed, so never opened")
    rows = (
        FolderInbox(spark, str(folder))
        .open_feed("passport")
        .rows.orderBy("row_no")
        .collect()
    )
    assert [(row.row_no, row.cells) for row in rows] == [
        (2, ["2024-03-01", "Омск"]),
        (5, [None, "2024-03-01", None, "7", None]),
        (6, [" as is ", "4500000000", "12"]),
    ]


def test_workbook_is_unreadable_if_corrupt_or_missing_its_sheet(spark, folder):
    rows_xml = build_rows_xml(["date"], ["2024-03-01", "listed"])
    for name, sheet in (
        ("cut", "blacklist"),
        ("altered", "blacklist"),
        ("other", "Blacklist"),
    ):
        write_workbook(folder / f"passport_{name}_01032024.xlsx", sheet, rows_xml)
    # Simulate corruption by truncating one workbook and altering bytes in another.
    truncated_path, altered_path = (
        folder / f"passport_{name}_01032024.xlsx" for name in ("cut", "altered")
    )
    truncated_path.write_bytes(truncated_path.read_bytes()[:-200])
    altered_path.write_bytes(altered_path.read_bytes().replace(b"listed", b"lasted"))
    feed = FolderInbox(spark, str(folder)).open_feed("passport")
    assert feed.rows.isEmpty()
    assert [row.status for row in feed.files.collect()] == ["unreadable"] * 3


def test_jdbc_query_selects_only_changed_rows(spark, odd_dir):
    # The URL and password are dummy values; no connection is made with them.
    connection = {"url": "jdbc:example://bank.invalid", "password": "made-up"}
    partition_options = {"partitionColumn": "create_dt", "numPartitions": "64"}
    bank = JdbcBank(
        spark,
        connection,
        {"bank_cards": {"dbtable": "bank_cards", **partition_options}},
    )
    assert bank.options("bank_cards", MIN_TIMESTAMP)["dbtable"] == "bank_cards"

    options = bank.options("bank_cards", march(1))
    assert options.items() >= (connection | partition_options).items()
    expected_query = (
        "FROM bank_cards WHERE coalesce(update_dt, create_dt) > '2024-03-01'"
    )
    extracted_rows = (
        connect_duckdb(odd_dir).execute(f"FROM {options['dbtable']}").fetchall()
    )
    assert extracted_rows
    assert_same_rows(
        extracted_rows, connect_duckdb(odd_dir).execute(expected_query).fetchall()
    )


def test_jdbc_table_without_partition_options_is_rejected(spark):
    with pytest.raises(ValueError, match="partitionColumn"):
        JdbcBank(spark, {}, {"bank_cards": {"dbtable": "bank_cards"}})
