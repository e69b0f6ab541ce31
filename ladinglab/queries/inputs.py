"""Input and output helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from ladinglab.operators.cleaning import add_derived_columns
from ladinglab.sources.tables import scan_table
from ladinglab.sources.warehouse import Warehouse


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw shipments table."""
    return scan_table(spark, data_dir, "raw_shipments")


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table and add its derived columns; Spark prunes any that are unused."""
    return add_derived_columns(scan_table(spark, data_dir, "shipment_facts"))


def open_warehouse(spark: SparkSession, output_dir: str | None) -> Warehouse:
    """Open the warehouse at `output_dir` if given, or create a scratch warehouse for this job."""
    return Warehouse(spark, output_dir) if output_dir else Warehouse.scratch(spark)
