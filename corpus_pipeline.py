"""Pipeline that turns raw documents into token ids for a training corpus.

The pipeline filters out low-quality and toxic documents, removes near-duplicates and
benchmark-contaminated documents, and tokenizes the rest. Each stage takes `(spark, docs, sf_dir)`,
where `sf_dir` contains the `documents`, `labels` and `benchmark` tables. The classifiers are
trained on the labelled documents in `sf_dir`, regardless of what earlier stages have removed.

The four filter stages return rows of `docs` unchanged, including any extra columns. Every stage
returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from ladinglab.llm import bpe, decontamination, near_duplicates, quality, toxicity
from ladinglab.llm.tables import (
    BYTE_LEVEL_TOKENIZER,
    read_labels,
    read_table,
    tokenizer_path,
)
from ladinglab.sources.scratch import materialized, releasing_steps


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, blank and below-threshold texts. Each row's quality is scored independently."""
    training_docs = read_table(spark, sf_dir, "documents")
    with releasing_steps():
        pairs = quality.preferences_from_labels(
            training_docs, read_labels(spark, sf_dir, "quality")
        )
        ranker = quality.fit_quality_ranker(training_docs, pairs)
    return quality.keep_high_quality(docs, ranker)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5.

    Each row is scored independently, and null text is treated as empty.
    """
    training_docs = read_table(spark, sf_dir, "documents")
    model = toxicity.fit_severity_model(
        training_docs, read_labels(spark, sf_dir, "toxic")
    )
    return toxicity.drop_toxic(docs, model)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest id.

    Rows with a null id or no words are never grouped.
    """
    return near_duplicates.drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows for an id (including null) if any of its texts contains a benchmark passage."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `ids` and the SHA-256 of the decoded text for each row.

    Null text is treated as empty.
    """
    codec = bpe.compile_codec(docs, tokenizer_path(BYTE_LEVEL_TOKENIZER))
    return bpe.round_trip(docs, codec).selectExpr(
        "doc_id", "n_tokens", "ids", "sha2(decoded, 256) AS decoded_sha256"
    )


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("bpe", tokenize),
]


@materialized
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    for stage in filter_stages:
        docs = materialized(stage)(spark, docs, sf_dir)
    return final_stage(spark, docs, sf_dir)
