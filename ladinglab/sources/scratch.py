"""Shared scratch storage for intermediate results, so that they survive executor loss."""

import atexit
import functools
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from ladinglab.sources import files

_active_steps: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("open_steps")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a local session may leave it unset; it then gets a temporary folder for this process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return _get_process_temp_folder()


@functools.cache
def _get_process_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="ladinglab-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet in the shared folder and read it back, so it is computed only once.

    This truncates the lineage and gives the planner accurate size statistics. In a join, the table
    is broadcast only if it is below Spark's threshold; otherwise it uses a plain shuffle, whose
    skewed partitions adaptive query execution can split.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    _active_steps.get([]).append((spark, path))
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def releasing_steps() -> Iterator[None]:
    """On exit, delete the tables that `materialize` created in this block or decorated job."""
    scratch_tables = []
    token = _active_steps.set(scratch_tables)
    try:
        yield
    finally:
        _active_steps.reset(token)
        for spark, path in scratch_tables:
            files.remove_owned_folder(spark, path)


def materialized(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to eagerly materialize its result and delete its intermediate tables."""

    @functools.wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        caller_context = copy_context()
        with releasing_steps():
            return caller_context.run(materialize, operator(*args, **kwargs))

    return wrapper
