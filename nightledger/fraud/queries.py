"""Fraud queries, each taking ``(spark, data_dir)``. Queries that write use a sandbox warehouse."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from nightledger.fraud import evidence, patterns, rules, summaries
from nightledger.functions.times import timestamp
from nightledger.histories.lookups import (
    Holders,
    get_terminal_cities,
    get_terminal_versions,
)
from nightledger.plans.trial import create_sandbox_warehouse
from nightledger.sources.tables import TableSource

REPORT_TIME = datetime(2024, 3, 1)

# Successive report runs as (report time, exclusive cutoff of the transactions loaded so far).
REPORT_RUNS = (
    (datetime(2024, 2, 1), datetime(2024, 2, 1)),
    (datetime(2024, 3, 1), None),
    (datetime(2024, 3, 2), None),
)


def _select_rule_inputs(tables: TableSource) -> DataFrame:
    return tables["fct_transactions"].selectExpr(*rules.RULE_INPUT_COLUMNS)
