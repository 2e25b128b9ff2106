"""A directory of Parquet tables that can serve as the inbox, the bank or a stored warehouse."""

from datetime import datetime
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession

from nightledger.schemas import SCHEMAS, SHEETS
from nightledger.sources.bank import filter_changed_since


class TableSource(Protocol):
    """A source that resolves table names to DataFrames."""

    spark: SparkSession

    def __getitem__(self, name: str) -> DataFrame: ...


class FeedFiles(NamedTuple):
    """A feed's raw ``rows``, in the ``inbox_sheet_rows`` or ``inbox_lines`` schema.

    ``rows`` may also contain rows from other feeds. A file-based inbox also provides the feed's
    ``files``: ``file_name``, ``feed``, ``file_date`` and a ``status`` of 'refused', 'unreadable',
    'held_back' or 'read'. Only 'read' files produce rows.
    """

    rows: DataFrame
    files: DataFrame | None = None


class Inbox(Protocol):
    """A source of daily feed files."""

    def open_feed(self, feed: str, after: datetime | None = None) -> FeedFiles:
        """Read a feed's files. Those dated at or before ``after`` may be skipped."""

    def stray_files(self) -> DataFrame | None:
        """Return a file-based inbox's unroutable files, with the reason in ``status``."""

    def archive(self, location: str) -> None:
        """Copy all delivered data unchanged to a previously unused location."""


class TableFolder:
    """Tables stored as ``<folder>/<name>.parquet``, each a single file or a directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, **options: str) -> DataFrame:
        """Read a table as a streaming DataFrame, passing ``options`` to Spark's file source."""
        # The file source accepts a single file only if the path is a glob.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        return (
            self.spark.readStream.schema(SCHEMAS[name])
            .options(**options)
            .parquet(pattern)
        )

    def extract(self, name: str, watermark: datetime) -> DataFrame:
        """Return the rows of a bank table that changed after ``watermark``."""
        return filter_changed_since(self[name], watermark)

    def open_feed(self, feed: str, after: datetime | None = None) -> FeedFiles:
        """Return the inbox table that contains the feed's rows."""
        return FeedFiles(self["inbox_sheet_rows" if feed in SHEETS else "inbox_lines"])

    def stray_files(self) -> None:
        """Return ``None``, since a table-based inbox has no files to route."""

    def archive(self, location: str) -> None:
        """Copy the two inbox tables to ``location``, which can itself be read as an inbox."""
        for name in ("inbox_lines", "inbox_sheet_rows"):
            self[name].write.parquet(f"{location}/{name}.parquet")
