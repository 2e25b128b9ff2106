"""Sandbox warehouses in the scratch directory, for running jobs without modifying stored tables."""

from pyspark.sql import SparkSession

from nightledger.storage.scratch import new_scratch_location
from nightledger.storage.warehouse import Warehouse


def create_sandbox_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse seeded from the tables in ``data_dir`` that writes to scratch storage."""
    return Warehouse.adopt(spark, new_scratch_location(spark, "warehouse"), data_dir)


def create_empty_sandbox(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in scratch storage."""
    return Warehouse.create(spark, new_scratch_location(spark, "warehouse"))
