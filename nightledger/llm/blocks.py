"""Run NumPy code on a DataFrame in blocks of bounded size.

Each task receives Arrow batches, which are split into blocks of a few megabytes of text. Python
worker memory therefore depends on the longest single text rather than on the partition size.
The session's Arrow batch size limit is lowered, since larger batches would only use more buffer
memory in both the JVM and Python.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nightledger.llm.arrays import slice_by_budget
from nightledger.session import get_shuffle_partitions
from nightledger.storage.shipping import ship_package

BLOCK_BYTES = 2 * 2**20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Any]


class Annotation(NamedTuple):
    """The schema of derived columns and the function that computes them for a block's rows."""

    schema: str
    compute: Callable[[pa.RecordBatch], Columns]


NO_ANNOTATION = Annotation("", lambda block: {})


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], text: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of at most ``BLOCK_BYTES`` of ``text``, or one oversized row."""
    for batch in batches:
        sizes = pc.binary_length(batch[text]).fill_null(0).to_numpy()
        for row_slice in slice_by_budget(sizes, BLOCK_BYTES):
            yield batch[row_slice]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Map each partition's Arrow batches to any number of output batches matching ``schema``."""
    _limit_arrow_batch_size(df.sparkSession)
    to_batch = _make_batch_converter(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _release_free_memory()
        return map(to_batch, func(batches))

    return df.mapInArrow(process_partition, schema)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    text: str = "text",
) -> DataFrame:
    """Apply ``func`` to each block, producing any number of rows matching ``schema``."""
    return map_batches(
        df, lambda batches: map(func, iter_text_blocks(batches, text)), schema
    )


def annotate(
    df: DataFrame,
    keep_cols: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    added_schema: str,
    text: str = "text",
) -> DataFrame:
    """Return each row's ``keep_cols`` plus the ``added_schema`` columns computed by ``func``."""
    schema = ", ".join(
        filter(None, [df.select(*keep_cols).schema.toDDL(), added_schema])
    )
    return map_blocks(
        df,
        lambda block: {**{name: block[name] for name in keep_cols}, **func(block)},
        schema,
        text,
    )


def block_column(
    spark: SparkSession,
    func: Callable[[pa.RecordBatch], pa.Array],
    return_type: str,
    *input_exprs: str,
) -> Column:
    """Build a column by applying ``func`` to blocks of the SQL expressions ``input_exprs``.

    One input must be named ``text``. All other columns stay in the JVM, regardless of their types.
    """
    _limit_arrow_batch_size(spark)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _release_free_memory()
        for batch in batches:
            blocks = iter_text_blocks([pa.RecordBatch.from_struct_array(batch)])
            yield pa.concat_arrays([func(block) for block in blocks])

    return F.arrow_udf(compute, return_type)(
        F.expr(f"struct({', '.join(input_exprs)})")
    )


def map_buckets(
    df: DataFrame,
    num_buckets: int | None,
    func: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Group rows by ``bucket``, an int below ``num_buckets``, and apply ``func`` to each group.

    The caller must choose enough buckets to bound their size. If ``num_buckets`` is None, a table
    already bucketed by ``bucket`` is read without repartitioning.
    """
    _limit_arrow_batch_size(df.sparkSession)
    to_batch = _make_batch_converter(schema)
    grouped = _group_by_bucket(df, num_buckets)
    return grouped.applyInArrow(lambda bucket: pa.table(to_batch(func(bucket))), schema)


def map_bucket_pairs(
    left_df: DataFrame,
    right_df: DataFrame,
    num_buckets: int | None,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like :func:`map_buckets` for two cogrouped tables; either side of a bucket may be empty."""
    _limit_arrow_batch_size(left_df.sparkSession)
    to_batch = _make_batch_converter(schema)
    cogrouped = _group_by_bucket(left_df, num_buckets).cogroup(
        _group_by_bucket(right_df, num_buckets)
    )
    return cogrouped.applyInArrow(
        lambda left, right: pa.table(to_batch(func(left, right))), schema
    )


def _group_by_bucket(df: DataFrame, num_buckets: int | None) -> GroupedData:
    """Group by bucket, assigning partitions round-robin to avoid skew from hash partitioning."""
    if num_buckets is None:
        return df.groupBy("bucket")
    num_partitions = min(num_buckets, get_shuffle_partitions(df.sparkSession))
    return df.repartitionById(num_partitions, "bucket").groupBy("bucket")


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    ship_package(spark)
    # A batch includes the row that exceeds the limit, so leave headroom for it to fit one block.
    spark.conf.set(
        _MAX_BATCH_BYTES_KEY,
        min(spark._jconf.arrowMaxBytesPerBatch(), BLOCK_BYTES * 7 // 8),
    )


def _release_free_memory() -> None:
    """Release unused memory that the allocators retained from earlier tasks on a reused worker."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _make_batch_converter(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_array(values: Any, data_type: pa.DataType) -> pa.Array:
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    def to_batch(columns: Columns) -> pa.RecordBatch:
        arrays = [to_array(columns[field.name], field.type) for field in arrow_schema]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return to_batch
