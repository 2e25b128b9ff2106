"""Helpers for building small tables and comparing results."""

from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from nightledger.functions.times import MAX_TIMESTAMP, MIN_TIMESTAMP
from nightledger.schemas import INPUT_SCHEMAS, SCHEMAS, TARGET_SCHEMAS

SECOND = timedelta(seconds=1)
NOON = datetime(2024, 1, 10, 12)
ALWAYS_VALID = (MIN_TIMESTAMP, MAX_TIMESTAMP, "N")

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "array<string>": pa.list_(pa.string()),
}


def march(day, hour=0):
    return datetime(2024, 3, day, hour)


def transaction(
    trans_id, seconds=0, card="c", terminal="t", result="SUCCESS", amount=1
):
    """Build a transaction fact row timestamped ``seconds`` after NOON."""
    trans_date = NOON + timedelta(seconds=seconds)
    return (
        trans_id,
        trans_date,
        card,
        "PAYMENT",
        Decimal(amount),
        result,
        terminal,
        NOON,
        None,
    )


def make_arrow_table(rows, schema):
    columns = [column.split() for column in schema.split(", ")]
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], _ARROW_TYPES[data_type])
            for index, (name, data_type) in enumerate(columns)
        }
    )


def make_df(spark, rows, schema):
    """Create a DataFrame from ``rows``; ``schema`` is a table name or a DDL string."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_rows(path, rows, table):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, SCHEMAS[table]), path)


def write_tables(data_dir, **rows):
    """Write every input and warehouse table to ``data_dir``, empty unless rows are given."""
    for name in INPUT_SCHEMAS | TARGET_SCHEMAS:
        write_rows(Path(data_dir) / f"{name}.parquet", rows.pop(name, []), name)
    assert not rows, f"unknown tables: {list(rows)}"
    return str(data_dir)


def connect_duckdb(data_dir):
    """Open a DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect(config={"threads": 2})
    for name in INPUT_SCHEMAS | TARGET_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def to_multiset(rows):
    """Convert rows or a DataFrame to a multiset, formatting floats to nine decimal places."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(f"{value:.9f}" if isinstance(value, float) else value for value in row)
        for row in rows
    )


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:5]}, missing: {missing[:5]}"


def assert_matches_sql(result, data_dir, sql):
    """Assert that ``result`` matches the output of ``sql`` in DuckDB, and return the rows."""
    cursor = connect_duckdb(data_dir).execute(sql)
    assert result.columns == [column[0] for column in cursor.description]
    expected = cursor.fetchall()
    assert_same_rows(result, expected)
    return expected
