"""Helpers for applying vectorized functions to a text column in batches of a few megabytes."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ladinglab.llm.arrays import bounded_slices
from ladinglab.sources.shipping import distribute_library

# Input expression for all operators: null becomes an empty string, invalid UTF-8 becomes U+FFFD.
TEXT = "coalesce(make_valid_utf8(text), '')"

# A task's working memory is a fixed multiple of this size, or of its longest text if larger.
SLICE_BYTES = 2 << 20

BatchFunction = Callable[[pa.Array], Sequence[pa.Array | np.ndarray]]


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices that hold about `SLICE_BYTES` of `column`."""
    for batch in batches:
        yield from (batch[rows] for rows in _slices_by_bytes(batch[column]))


def compute_struct_column(
    df: DataFrame, batch_fn: BatchFunction, schema: str, source: str = TEXT
) -> Column:
    """Build a struct column from `batch_fn`, which maps `source` values to one array per field."""
    distribute_library(df.sparkSession)
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct_type))

    @F.arrow_udf(struct_type)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for rows in _slices_by_bytes(values):
                results = zip(batch_fn(values[rows]), fields, strict=True)
                arrays = [pa.array(result, field.type) for result, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    return run(F.expr(source))


def map_documents(
    docs: DataFrame, batch_fn: BatchFunction, schema: str, source: str = TEXT
) -> DataFrame:
    """Return each row's `doc_id` and the fields computed by `batch_fn`."""
    result = compute_struct_column(docs, batch_fn, schema, source).alias("result")
    return docs.select("doc_id", result).select("doc_id", "result.*")


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    """Distribute this library to the executors, then apply `func` with `mapInArrow`."""
    distribute_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def _slices_by_bytes(values: pa.Array) -> Iterator[slice]:
    return bounded_slices(pc.binary_length(values).to_numpy(), SLICE_BYTES)
