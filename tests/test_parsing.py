"""Test edge cases for file names, amounts, timestamps and verdicts. Malformed text is synthetic."""

from datetime import datetime
from decimal import Decimal

from nightledger.functions import text
from nightledger.inbox.parsing import parse_blacklist, parse_transactions
from tests.support import make_df, march


def assert_parses(spark, parser, expected):
    raw_df = make_df(spark, [(raw,) for raw in expected], "raw string")
    assert dict(raw_df.selectExpr("raw", parser("raw")).collect()) == expected


def test_parses_amounts(spark):
    valid = {
        "12,50": "12.50",
        "13": "13.00",
        " 7,1 RUB": "7.10",
        "5.20": "5.20",
        "1 250,00": "1.00",
        "3,125": "3.13",
        "-3,125": "-3.13",
        "0,004" + "9" * 60: "0.00",
        "9" * 15 + ",995": "1" + "0" * 15,
    }
    invalid = [
        None,
        "",
        " ",
        "abc",
        "1,",
        ",5",
        "+1",
        "1e3",
        "1.204,10",
        "9" * 16,
        "١٢",
        "5\n",
        "\t5",
    ]
    expected = {raw: Decimal(value) for raw, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_parses(spark, text.parse_amount, expected)


def test_parses_timestamps(spark):
    valid = ["2024-02-29 23:59:59", "2024-03-10 02:30:00", "1582-10-10 00:00:00"]
    invalid = [
        "2023-02-29 10:00:00",
        "2024-03-01 24:00:00",
        "2024-03-01 10:00:60",
        "2024-03-01T10:00:00",
        "2024-3-1 10:00:00",
        "2024-03-01 10:00:00.5",
        "2024-03-01 10:00:00\n",
        " 2024-03-01 10:00:00",
        "0000-01-01 00:00:00",
    ]
    expected = {raw: datetime.fromisoformat(raw) for raw in valid} | dict.fromkeys(
        invalid
    )
    assert_parses(spark, text.parse_time, expected)


def test_parses_file_dates(spark):
    valid = ["x_01032024.txt", "x_more_01032024", "x.y_01032024.tar.gz", "_01032024."]
    invalid = [
        "01032024.txt",
        "x_99992024.txt",
        "x_30022024",
        "x_1032024",
        "x_01032024.a_b",
        "x_",
    ]
    assert_parses(
        spark, text.file_date, dict.fromkeys(valid, march(1)) | dict.fromkeys(invalid)
    )


def test_full_name_preserves_separators_for_null_parts(spark):
    names_df = make_df(spark, [("A", None), (None, None)], "last string, first string")
    full_names = names_df.selectExpr(text.full_name("last", "first", "last")).collect()
    assert [row[0] for row in full_names] == ["A  A", "  "]


def test_assigns_first_matching_verdict_to_each_line(spark):
    verdicts = {
        "1;2024-03-01 10:00:00;1;;;;header": "skipped",
        "": "skipped",
        "1;2024-03-01 10:00:00;1;;;;": "good",
        ";never;x;;;": "field_count",
        ";never;x;;;;": "missing_key",
        "1;never;x;;;;": "bad_date",
        "1;2024-03-01 10:00:00;x;;;;": "bad_amount",
    }
    lines = [
        ("transactions_01032024.txt", n, line) for n, line in enumerate(verdicts, 1)
    ]
    parsed = (
        parse_transactions(make_df(spark, lines, "inbox_lines"))
        .orderBy("row_no")
        .collect()
    )
    assert [row.verdict for row in parsed] == list(verdicts.values())
    assert [row.content for row in parsed] == [None] * 3 + list(verdicts)[3:]


def test_rejected_sheet_row_preserves_all_cells(spark):
    row = ("passport_01032024.xlsx", "blacklist", 2, ["soon", "p", None, ""])
    [parsed] = parse_blacklist(make_df(spark, [row], "inbox_sheet_rows")).collect()
    assert (parsed.verdict, parsed.content) == ("bad_date", '["soon","p",null,""]')
