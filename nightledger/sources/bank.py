"""Incremental extracts from the bank's card, account and client tables."""

from collections.abc import Mapping
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nightledger.functions.times import MIN_TIMESTAMP, timestamp
from nightledger.schemas import SCHEMAS


class Bank(Protocol):
    """A source of ``bank_cards``, ``bank_accounts`` and ``bank_clients``."""

    def extract(self, name: str, watermark: datetime) -> DataFrame:
        """Return the rows changed after ``watermark``, or all rows if it is 1900-01-01."""


class JdbcBank:
    """The bank's database tables, read through Spark's JDBC source.

    ``connection`` holds the JDBC options common to all tables, such as ``url`` and credentials.
    ``tables`` holds per-table options: ``dbtable``, plus ``partitionColumn``, ``lowerBound``,
    ``upperBound`` and ``numPartitions`` to parallelize the read. A single-partition read must be
    requested explicitly by setting ``numPartitions`` to 1.
    """

    def __init__(
        self,
        spark: SparkSession,
        connection: Mapping[str, str],
        tables: Mapping[str, Mapping[str, str]],
    ):
        for name, options in tables.items():
            if (
                "partitionColumn" not in options
                and str(options.get("numPartitions")) != "1"
            ):
                raise ValueError(
                    f"give {name} a partitionColumn and bounds, or numPartitions 1"
                )
        self._spark = spark
        self._connection = connection
        self._tables = tables

    def extract(self, name: str, watermark: datetime) -> DataFrame:
        """Return the rows changed after ``watermark``, pushing the filter down to the database."""
        df = (
            self._spark.read.format("jdbc")
            .options(**self.options(name, watermark))
            .load()
        )
        return df.selectExpr(
            *(
                f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
                for field in StructType.fromDDL(SCHEMAS[name])
            )
        )

    def options(self, name: str, watermark: datetime) -> dict[str, str]:
        """Build the JDBC options for one extract.

        The watermark is inlined in the query as a standard SQL literal, because not every JDBC
        dialect supports predicate pushdown on ``timestamp_ntz`` values.
        """
        defaults = {"fetchsize": "10000", "preferTimestampNTZ": "true"}
        options = {**defaults, **self._connection, **self._tables[name]}
        if watermark != MIN_TIMESTAMP:
            predicate = _build_watermark_predicate(
                f"TIMESTAMP '{watermark.isoformat(sep=' ')}'"
            )
            options["dbtable"] = (
                f"(SELECT * FROM {options['dbtable']} WHERE {predicate}) changed"
            )
        return options


def filter_changed_since(df: DataFrame, watermark: datetime) -> DataFrame:
    """Return rows last modified strictly after ``watermark``, or all rows if it is 1900-01-01."""
    return (
        df
        if watermark == MIN_TIMESTAMP
        else df.where(_build_watermark_predicate(timestamp(watermark)))
    )


def _build_watermark_predicate(literal: str) -> str:
    """Build the watermark filter, avoiding ``coalesce`` to allow pushdown and index use."""
    return f"update_dt > {literal} OR (update_dt IS NULL AND create_dt > {literal})"
