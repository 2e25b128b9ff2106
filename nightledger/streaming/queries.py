"""Streaming jobs exposed as query functions that take ``(spark, data_dir)``.

Each streams a table from ``data_dir`` into a sandbox warehouse, waits until all input has been
processed and returns the output table.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from nightledger.plans.trial import create_sandbox_warehouse
from nightledger.schemas import CLIENTS, TERMINALS
from nightledger.sources.tables import TableFolder
from nightledger.streaming import alerts, loads
