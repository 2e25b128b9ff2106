"""Spark session helpers: recommended settings, library configuration and concurrent jobs."""

import gc
import logging
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

_log = logging.getLogger(__name__)

S = TypeVar("S")
T = TypeVar("T")

HOT_GROUP_ROWS_CONF = "spark.nightledger.hotGroupRows"
VERSION_THRESHOLD_CONF = "spark.nightledger.crowdedVersions"
SINGLE_WRITER_CONF = "spark.nightledger.singleWriter"

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session with the recommended settings, overridden by ``settings``."""
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("nightledger").config(map=conf).getOrCreate()


def get_hot_group_threshold(spark: SparkSession) -> int:
    """Return the row count at which a skewed group should be split across tasks."""
    return int(spark.conf.get(HOT_GROUP_ROWS_CONF, "32768"))


def get_version_threshold(spark: SparkSession) -> int:
    """Return the maximum versions per key for which a lookup compares events with every version."""
    return int(spark.conf.get(VERSION_THRESHOLD_CONF, "256"))


def is_single_writer(spark: SparkSession) -> bool:
    """Return whether the config declares that no other process writes to the warehouses."""
    return spark.conf.get(SINGLE_WRITER_CONF, "false").lower() == "true"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto broadcast join threshold in bytes; negative means disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the broadcast join threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= get_broadcast_threshold(df.sparkSession)


def collect_garbage(spark: SparkSession) -> None:
    """Run Python and JVM GC to free plans and broadcasts held by unreachable Python objects."""
    gc.collect()
    spark._jvm.System.gc()


def trim_driver_memory(spark: SparkSession) -> None:
    """Release the driver's freed native memory to the OS, if the JVM supports it.

    The C allocator otherwise retains that memory, so the process grows with each new kind of job.
    """
    jvm = spark._jvm
    try:
        invoke_args = spark.sparkContext._gateway.new_array(jvm.Object, 4)
        invoke_args[0] = jvm.javax.management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        )
        invoke_args[1] = "systemTrimNativeHeap"
        # The MBean server's class is not accessible by reflection, so call through its interface.
        methods = jvm.Class.forName("javax.management.MBeanServer").getMethods()
        invoke = next(method for method in methods if method.getName() == "invoke")
        server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
        result = invoke.invoke(server, invoke_args)
    except (Py4JError, PySparkException):
        result = "cannot be trimmed"
    _log.debug("driver memory: %s", result)


def run_in_parallel(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Submit the Spark jobs of independent steps concurrently and return their results in order.

    A failing step does not interrupt the others; its error is raised once all have finished.
    """
    wrapped_steps = [_with_thread_context(spark, step) for step in steps]
    with ThreadPoolExecutor(max(len(wrapped_steps), 1)) as pool:
        futures = [pool.submit(step) for step in wrapped_steps]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[S], T], inputs: Iterable[S], at_once: int
) -> Iterator[T]:
    """Apply ``func`` in a thread pool, consuming ``inputs`` lazily and yielding results in order.

    If iterating ``inputs`` raises, results for earlier inputs are yielded before re-raising.
    """
    futures, input_error = deque(), None
    with ThreadPoolExecutor(at_once) as pool:
        input_iter = iter(inputs)
        while True:
            try:
                futures.append(
                    pool.submit(
                        _with_thread_context(spark, partial(func, next(input_iter)))
                    )
                )
            except StopIteration:
                break
            except Exception as error:
                input_error = error
                break
            while futures and (futures[0].done() or len(futures) > at_once):
                yield futures.popleft().result()
        yield from (future.result() for future in futures)
    if input_error:
        raise input_error


def _with_thread_context(spark: SparkSession, func: Callable[[], T]) -> Callable[[], T]:
    """Wrap ``func`` to inherit the current thread's Spark properties and context variables."""
    return partial(copy_context().run, inheritable_thread_target(spark)(func))
