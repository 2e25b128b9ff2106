"""An inbox backed by a directory of daily files named ``<feed>_[<more>_]<ddMMyyyy>.<ext>``.

Files are routed and checked against the watermark by name, and only those that pass are opened. A
file is marked as read only if its reader confirms it; otherwise it is unreadable and has no rows.
"""

import gzip
import re
import zlib
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from nightledger.functions.times import timestamp
from nightledger.inbox.routing import route_file_names
from nightledger.operators.relational import aggregate
from nightledger.schemas import SHEETS, TERMINALS
from nightledger.sources import workbooks
from nightledger.sources.tables import FeedFiles
from nightledger.storage.files import Folder
from nightledger.storage.scratch import materialize
from nightledger.storage.shipping import ship_package

# Spark reports file names percent-encoded, but does not encode plus signs.
_FILE_NAME_EXPR = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"
# Hadoop's checksumming local file system cannot open file names containing a colon.
_RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# Spark's text source treats files with these extensions as compressed, regardless of content.
_CODEC_EXTENSIONS = (
    ".bz2",
    ".deflate",
    ".gz",
    ".gzip",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)
_GZIP_START = b"\x1f\x8b"
_ZIP_START = b"PK\x03\x04"
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"

_Rows = list[tuple[int, list[str | None]]]


class FolderInbox:
    """An inbox that reads daily files from a directory.

    Transactions are UTF-8 text, plain or gzipped. Sheet feeds are workbooks with any extension,
    or semicolon-delimited ``.csv`` files. ``title_rows`` is the number of rows to skip above each
    header.
    """

    def __init__(self, spark: SparkSession, folder: str, title_rows: int = 0):
        self.spark = spark
        self._folder = Folder(spark, folder)
        self._title_rows = title_rows

    def open_feed(self, feed: str, after: datetime | None = None) -> FeedFiles:
        """Read numbered sheet rows or lines from the feed's files dated later than ``after``.

        If any file of a terminal snapshot is unreadable, the whole snapshot is held back, since the
        terminals in that file would otherwise be treated as deleted.
        """
        date_filter = "true" if after is None else f"file_date > {timestamp(after)}"
        files_df = self._listing().where(f"status = 'routed' AND feed = '{feed}'")
        names = [
            name
            for (name,) in files_df.where(date_filter).select("file_name").collect()
        ]
        if feed in SHEETS:
            rows_df = self._sheet_rows(names, SHEETS[feed])
            row_number_col = "row_no"
        else:
            rows_df = self._lines(names)
            row_number_col = "line_no"

        is_empty_text = (
            "false" if feed in SHEETS else f"size <= {len(_BYTE_ORDER_MARK)}"
        )
        is_unreadable = f"was_read IS NULL AND NOT {is_empty_text}"
        is_incomplete = f"bool_or({is_unreadable}) OVER (PARTITION BY file_date)"
        status_expr = f"""
            CASE WHEN NOT {date_filter} THEN 'refused'
                 WHEN {is_unreadable} THEN 'unreadable'
                 WHEN feed = '{TERMINALS.feed}' AND {is_incomplete} THEN 'held_back'
                 ELSE 'read' END"""
        read_files_df = rows_df.selectExpr("file_name", "true AS was_read").distinct()
        joined_df = files_df.join(read_files_df, "file_name", "left")
        files_df = materialize(
            joined_df.selectExpr(
                "file_name", "feed", "file_date", f"{status_expr} AS status"
            )
        )
        if feed == TERMINALS.feed:
            rows_df = rows_df.join(
                files_df.where("status = 'held_back'"), "file_name", "anti"
            )
        rows_df = rows_df.withColumn(
            row_number_col, rows_df[row_number_col] - self._title_rows
        )
        return FeedFiles(rows_df.where(f"{row_number_col} > 0"), files_df)

    def stray_files(self) -> DataFrame:
        """Return the files whose names cannot be routed to a feed and date."""
        return self._listing().where("status <> 'routed'").drop("size")

    def archive(self, location: str) -> None:
        """Copy every file to ``location``, byte for byte."""
        self._folder.copy_files(Folder(self.spark, location))

    def _listing(self) -> DataFrame:
        sizes = self._folder.file_sizes()
        columns = [
            pa.array(sizes.keys(), pa.string()),
            pa.array(sizes.values(), pa.int64()),
        ]
        return route_file_names(
            self.spark.createDataFrame(pa.table(columns, ["file_name", "size"]))
        )

    def _reader(self, names: Sequence[str]) -> DataFrameReader:
        """Return a reader limited to the given files, escaping glob characters in their names."""
        escaped = (re.sub(r"[\\*?\[\]{},^]", r"\\\g<0>", name) for name in names)
        glob_pattern = "{" + ",".join(escaped) + "}"
        return self.spark.read.options(
            **_RAW_LOCAL_FS_OPTIONS, pathGlobFilter=glob_pattern
        )

    def _lines(self, names: Sequence[str]) -> DataFrame:
        compressed_names = {
            name for name in names if name.lower().endswith(_CODEC_EXTENSIONS)
        }
        lines_df = self._split_lines(
            [name for name in names if name not in compressed_names]
        )
        lines_df = lines_df.select("file_name", "line_no", "line_text")
        if not compressed_names:
            return lines_df
        decompressed_df = self._whole_files(sorted(compressed_names), _read_text_rows)
        return lines_df.union(
            decompressed_df.selectExpr("file_name", "row_no", "get(cells, 0)")
        )

    def _split_lines(self, names: Sequence[str]) -> DataFrame:
        """Read numbered lines from text files, using input splits to parallelize large files.

        A line's number is its position in its split plus the line count of the file's prior splits.
        ``is_utf8`` and ``looks_packed`` (gzip or ZIP magic bytes) are computed on the raw bytes.
        """
        magic_checks = (
            f"startswith(binary(value), X'{s.hex()}')"
            for s in (_GZIP_START, _ZIP_START)
        )
        text_df = self._reader(names).text(self._folder.location, lineSep="\n")
        lines_df = materialize(
            text_df.selectExpr(
                _FILE_NAME_EXPR,
                "_metadata.file_block_start AS split",
                "monotonically_increasing_id() AS position",
                "make_valid_utf8(value) AS line",
                "is_valid_utf8(value) AS is_utf8",
                f"{' OR '.join(magic_checks)} AS looks_packed",
            ).selectExpr(
                "* EXCEPT (line)",
                r"IF(endswith(line, '\r'), left(line, length(line) - 1), line) AS line_text",
            )
        )
        split_keys = ["file_name", "split"]
        lines_before = "sum(lines) OVER (PARTITION BY file_name ORDER BY split) - lines"
        offsets_df = aggregate(
            lines_df, split_keys, "count(*) AS lines", "min(position) AS first"
        ).selectExpr(*split_keys, f"{lines_before} - first + 1 AS shift")
        return lines_df.join(materialize(offsets_df), split_keys).selectExpr(
            "file_name",
            "position + shift AS line_no",
            "line_text",
            "is_utf8",
            "looks_packed",
        )

    def _sheet_rows(self, names: Sequence[str], sheet: str) -> DataFrame:
        read = partial(_read_table_rows, sheet=sheet)
        if csv_names := [name for name in names if name.lower().endswith(".csv")]:
            rows_df, plain_text_names = self._split_cells(csv_names)
            if remaining_names := [
                name for name in names if name not in plain_text_names
            ]:
                rows_df = rows_df.union(self._whole_files(remaining_names, read))
        else:
            rows_df = self._whole_files(names, read)
        return rows_df.selectExpr(
            "file_name", f"'{sheet}' AS sheet_name", "row_no", "cells"
        )

    def _split_cells(self, names: Sequence[str]) -> tuple[DataFrame, set[str]]:
        """Return the rows and names of the plain text files; non-UTF-8 files produce no rows."""
        lines_df = self._split_lines(names)
        agg_exprs = (
            "bool_or(line_no = 1 AND looks_packed) AS is_packed",
            "every(is_utf8) AS is_intact",
        )
        text_files_df = materialize(
            aggregate(lines_df, ["file_name"], *agg_exprs).where("NOT is_packed")
        )
        rows_df = lines_df.join(
            text_files_df.where("is_intact"), "file_name", "semi"
        ).selectExpr("file_name", "line_no AS row_no", "split(line_text, ';') AS cells")
        return rows_df, {file.file_name for file in text_files_df.collect()}

    def _whole_files(
        self, names: Sequence[str], read: Callable[[str, bytes], _Rows]
    ) -> DataFrame:
        """Read non-splittable files, prepending a sentinel row 0 to each readable file."""
        ship_package(self.spark)
        files_df = self._reader(names).load(self._folder.location, format="binaryFile")
        schema = "file_name string, row_no bigint, cells array<string>"
        contents_df = files_df.selectExpr(_FILE_NAME_EXPR, "content")
        return materialize(
            contents_df.mapInArrow(partial(_parse_file_batches, read), schema)
        )


def _parse_file_batches(
    read: Callable[[str, bytes], _Rows], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fields = {
        "file_name": pa.string(),
        "row_no": pa.int64(),
        "cells": pa.list_(pa.string()),
    }
    for batch in batches:
        for name, content in zip(
            batch["file_name"].to_pylist(), batch["content"], strict=True
        ):
            try:
                row_numbers, cells = zip(
                    (0, []), *read(name, content.as_py()), strict=True
                )
            except ValueError:
                continue
            yield pa.record_batch(
                [[name] * len(row_numbers), row_numbers, cells], pa.schema(fields)
            )


def _read_table_rows(name: str, content: bytes, sheet: str) -> _Rows:
    if content.startswith(_ZIP_START) or not name.lower().endswith(".csv"):
        return workbooks.sheet_rows(content, sheet)
    return [
        (row_no, line.split(";")) for row_no, (line,) in _read_text_rows(name, content)
    ]


def _read_text_rows(name: str, content: bytes) -> _Rows:
    try:
        content = (
            gzip.decompress(content) if content.startswith(_GZIP_START) else content
        )
    except (OSError, EOFError, zlib.error) as error:
        raise ValueError(f"{name} is damaged") from error
    lines = content.decode("utf-8-sig").removesuffix("\n").split("\n")
    return [
        (line_no, [line.removesuffix("\r")]) for line_no, line in enumerate(lines, 1)
    ]
