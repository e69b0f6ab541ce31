"""Readers for input tables, each a file or folder named `<table>.parquet` in the data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from ladinglab.schema import INPUT_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table `name`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table by name, with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def file_stream(
    spark: SparkSession, batch_bytes: int | None = None
) -> DataStreamReader:
    """Return a stream reader that takes `batch_bytes` per micro-batch, or all new files if unset.

    Jobs that read stored rows do so once per batch, so a backlog is cheapest as a single batch.
    """
    reader = spark.readStream
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read an input table as a stream of its files, oldest first, with its declared schema."""
    # The file source takes a folder or a glob, never a plain file; a glob covers both layouts.
    glob = table_path(data_dir, "{" + name + "}")
    return file_stream(spark, batch_bytes).schema(INPUT_SCHEMAS[name]).parquet(glob)
