"""Intermediate tables, stored in the shared checkpoint directory to survive executor loss."""

import tempfile
import threading
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from nightledger.session import collect_garbage, trim_driver_memory
from nightledger.storage.files import Folder

_CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scratch_root_lock = threading.Lock()
_scoped_workspace: ContextVar["Workspace | None"] = ContextVar(
    "released_scratch", default=None
)


def new_scratch_location(spark: SparkSession, prefix: str) -> str:
    """A new, unused location under ``spark.checkpoint.dir``."""
    return f"{_get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage and gives Spark accurate size statistics, so it can choose between
    a broadcast join and a shuffle join based on the actual size.
    """
    if scratch := _scoped_workspace.get():
        return scratch.store(df)
    return _write_and_reload(df, new_scratch_location(df.sparkSession, "rows"))


def materialize_bucketed(
    spark: SparkSession, dfs: Iterable[DataFrame], key: str, num_buckets: int
) -> DataFrame:
    """Like :func:`materialize`, but bucketed so that grouping by ``key`` needs no shuffle.

    ``dfs`` must contain at least one DataFrame; they are appended in order. Each task writes one
    file per bucket it has rows for, so each input partition should contain few keys.
    """
    scratch = _scoped_workspace.get()
    location = scratch.location() if scratch else new_scratch_location(spark, "rows")
    table_name = f"nightledger_scratch_{uuid4().hex}"
    try:
        for df in dfs:
            writer = df.write.bucketBy(num_buckets, key)
            writer.saveAsTable(
                table_name, "parquet", "append", path=location, compression="zstd"
            )
        return spark.table(table_name)
    finally:
        # Dropping an external table keeps its files, and the DataFrame retains the bucket spec.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class Workspace:
    """A directory of temporary scratch tables; see :func:`workspace`."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._root = new_scratch_location(spark, "work")
        self._used = False

    def location(self) -> str:
        """Return a unique path inside the workspace."""
        self._used = True
        return f"{self._root}/{uuid4().hex}"

    def store(self, df: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but the table is deleted with the workspace."""
        return _write_and_reload(df, self.location())

    def remove(self) -> None:
        """Delete the workspace directory and all of its tables."""
        if self._used:
            folder = Folder(self.spark, self._root)
            folder.system.delete(folder.path, True)


class _MemoryTrimmingWorkspace(Workspace):
    """A workspace for long sequences of jobs that trims driver memory after each write."""

    def store(self, df: DataFrame) -> DataFrame:
        materialized_df = super().store(df)
        trim_driver_memory(self.spark)
        return materialized_df


@contextmanager
def released_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete every table that :func:`materialize` wrote inside the block."""
    scratch = Workspace(spark)
    token = _scoped_workspace.set(scratch)
    try:
        yield
    finally:
        _scoped_workspace.reset(token)
        scratch.remove()


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a workspace that is deleted on exit. Use :func:`materialize` for results needed later.

    Every step in the block writes its output to a table, so its shuffle files are never reused.
    Spark is configured to delete them immediately instead of at the next garbage collection. Driver
    memory from earlier steps is also released, so it does not accumulate across chained operators.
    """
    collect_garbage(spark)
    scratch = _MemoryTrimmingWorkspace(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield scratch
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
        scratch.remove()


def _write_and_reload(df: DataFrame, location: str) -> DataFrame:
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    with _scratch_root_lock:
        return _get_local_scratch_root().name


@cache
def _get_local_scratch_root() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch directory for local mode. It is deleted when Python exits."""
    return tempfile.TemporaryDirectory(
        prefix="nightledger-", ignore_cleanup_errors=True
    )
