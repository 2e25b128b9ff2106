"""Analytical queries over the stored warehouse, each taking ``(spark, data_dir)``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from nightledger.analytics import habits, networks, scoring, sketches
from nightledger.histories.lookups import (
    get_latest_terminal_cities,
    get_terminal_cities,
)
from nightledger.schemas import CLIENTS

TRAINING_CUTOFF = datetime(2024, 2, 15)
