"""Queries that run each corpus operator on its full input table, given `(spark, data_dir)`.

Where a result can be expressed in SQL, an adjacent constant holds a brute-force DuckDB equivalent.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from ladinglab.llm import (
    bpe,
    decontamination,
    language,
    near_duplicates,
    quality,
    search,
    sharding,
    token_counts,
    token_files,
    toxicity,
)
from ladinglab.llm.tables import (
    BYTE_LEVEL_TOKENIZER,
    WORD_LEVEL_TOKENIZER,
    read_labels,
    read_table,
    tokenizer_path,
)
from ladinglab.sources.scratch import releasing_steps, new_scratch_path

# Hold out 20% of the documents from training to evaluate the classifiers.
HELD_OUT = "(crc32(string(doc_id)) % 5 = 0)"
END_OF_DOCUMENT = 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its number of single-language spans."""
    docs = read_table(spark, data_dir, "documents")
    labels = docs.filter(f"NOT {HELD_OUT}").selectExpr("doc_id", "lang AS label")
    return language.identify_languages(
        docs, language.fit_language_field(docs, labels)
    ).selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "lang_pred",
        "score",
        "size(spans) AS n_spans",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it passes the threshold."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_labels(spark, data_dir, "quality").filter(f"NOT {HELD_OUT}")
    with releasing_steps():
        ranker = quality.fit_quality_ranker(
            docs, quality.preferences_from_labels(docs, labels)
        )
    return quality.rank_quality(docs, ranker).selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "score",
        "int(kept) AS predicted",
        "strength",
    )


def token_length_histogram(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the document count, quantile and post-truncation token total per encoded length."""
    docs = read_table(spark, data_dir, "documents")
    codec = bpe.compile_codec(docs, tokenizer_path(BYTE_LEVEL_TOKENIZER, tokenizer_dir))
    return token_counts.length_histogram(bpe.encode(docs, codec))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating exact duplicates."""
    return sharding.shard_by_equal_text(
        read_table(spark, data_dir, "documents"), 16
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingles have a Jaccard similarity of at least 0.8."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates.group_near_duplicates(docs, shingle_words=4, similarity=0.8)


NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[^ \t-\r]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 3], ' ')
                FOR i IN generate_series(1, greatest(len(words) - 3, 1))]) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS source, b.doc_id AS target FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, target FROM reach JOIN links ON reached = source)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles"""


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    codec = bpe.compile_codec(docs, tokenizer_path(BYTE_LEVEL_TOKENIZER, tokenizer_dir))
    return bpe.round_trip(docs, codec).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity on the `labels.toxic` scale and a toxicity flag."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_labels(spark, data_dir, "toxic").filter(f"NOT {HELD_OUT}")
    return toxicity.grade_toxicity(
        docs, toxicity.fit_severity_model(docs, labels)
    ).selectExpr(
        "doc_id", f"{HELD_OUT} AS held_out", "severity", "grade", "grade > 0 AS toxic"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours of every twentieth embedding by quantized inner product."""
    vectors = search.quantize(read_table(spark, data_dir, "embeddings"), scale=64)
    return search.top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM (
    SELECT asked.vec_id AS query_id, offered.vec_id,
        list_dot_product(asked.vector, offered.vector)::BIGINT AS score
    FROM vectors asked JOIN vectors offered ON asked.vec_id != offered.vec_id
    WHERE asked.vec_id % 20 = 0)
QUALIFY rank <= 20"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and count the benchmark items matched."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def token_file_digests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files and read them back for per-document offsets and checksums."""
    docs = read_table(spark, data_dir, "documents")
    output_path = output_dir or new_scratch_path(spark, "tokens")
    tokenizer = tokenizer_path(WORD_LEVEL_TOKENIZER, tokenizer_dir)
    token_files.write_token_files(docs, tokenizer, output_path, END_OF_DOCUMENT)
    return token_files.read_token_files(spark, output_path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )
