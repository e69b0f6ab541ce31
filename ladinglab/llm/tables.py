"""Readers for the corpus input tables, each a Parquet file or directory named `<table>.parquet`."""

import os

from pyspark.sql import DataFrame, SparkSession

from ladinglab.sources.tables import table_path

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
WORD_LEVEL_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `embeddings` or `benchmark` table."""
    return spark.read.parquet(table_path(data_dir, name))


def read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read one column of the `labels` table as `(doc_id, label)`."""
    return read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", f"{column} AS label"
    )


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of tokenizer file `name` in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(directory, name)
