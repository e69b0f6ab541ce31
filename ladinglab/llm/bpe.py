"""Byte-level BPE encoding and decoding using a precompiled lexicon of frequent words.

Spark counts every word in the corpus. The most frequent words are encoded once and compiled, with
their token ids, into a finite-state transducer that each executor memory-maps. During encoding,
BPE merges run only for words missing from it. The lexicon affects performance, never the output.

Token ids are packed into one binary value per document as little-endian unsigned 32-bit integers.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladinglab.llm.arrays import Ragged
from ladinglab.llm.byte_level import ByteLevelBpe
from ladinglab.llm.columns import TEXT, slice_batches, map_batches, map_documents
from ladinglab.llm.transducer import Transducer, compile_transducer
from ladinglab.sources.shipping import distribute_file

ID_TYPE = "<u4"
_MAX_ENTRY_BYTES = 48


@dataclass(frozen=True)
class Codec:
    """Handle to the tokenizer and lexicon files on the executors of one Spark application."""

    tokenizer_file: str
    lexicon_file: str

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as a row of token ids."""
        tokenizer = _load_tokenizer(self.tokenizer_file)
        words = tokenizer.split(texts)
        cached_ids = _load_lexicon(self.lexicon_file).look_up(
            Ragged.from_binary(words.vocabulary)
        )
        miss_indices = np.flatnonzero(cached_ids.lengths == 0)
        computed_ids = tokenizer.merge(
            Ragged.from_binary(words.vocabulary.take(miss_indices))
        )
        word_indices = np.concatenate(
            [cached_ids.owners, miss_indices[computed_ids.owners]]
        )
        ids = np.concatenate([cached_ids.values, computed_ids.values]).astype(ID_TYPE)
        return words.codes.substitute(
            Ragged.from_owners(word_indices, ids, len(cached_ids))
        )

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of token ids to text."""
        return _load_tokenizer(self.tokenizer_file).decode(ids)


def compile_codec(
    docs: DataFrame, tokenizer_path: str, lexicon_size: int = 100_000
) -> Codec:
    """Compile the `lexicon_size` most frequent words in `docs` and distribute them to executors.

    `tokenizer_path` is a `tokenizers` JSON file and only needs to be readable on the driver.
    The codec encodes any text correctly, even if it was compiled from an empty table.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_bytes()
    tokenizer = ByteLevelBpe(tokenizer_json)
    tokenizer_file = distribute_file(spark, tokenizer_json, ".json")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            words = _load_tokenizer(tokenizer_file).split(batch["text"])
            yield pa.record_batch(
                {"word": words.vocabulary, "n": np.bincount(words.codes.values)}
            )

    frequent_words = (
        map_batches(
            docs.selectExpr(f"{TEXT} AS text"), count_words, "word binary, n bigint"
        )
        .filter(f"length(word) <= {_MAX_ENTRY_BYTES}")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .filter("n > 1")
        .orderBy(F.desc("n"), "word")
        .limit(lexicon_size)
        .toArrow()["word"]
        .combine_chunks()
    )
    ids = (row.tolist() for row in tokenizer.merge(Ragged.from_binary(frequent_words)))
    lexicon = (
        dict(zip(frequent_words.to_pylist(), ids, strict=True)) | tokenizer.added_words
    )
    return Codec(
        tokenizer_file, distribute_file(spark, compile_transducer(lexicon), ".fst")
    )


def encode(docs: DataFrame, codec: Codec) -> DataFrame:
    """Tokenize each row of `docs`, returning `doc_id`, `n_tokens` and `ids`.

    No tokens are added and there is no truncation or padding. A special token that appears in the
    text maps to its own id. Null or empty text produces no tokens. Duplicate rows and rows with a
    null `doc_id` are encoded like any other.
    """

    def encode_batch(texts: pa.Array):
        ids = codec.encode(texts)
        return ids.lengths, ids.to_binary(ID_TYPE)

    return map_documents(docs, encode_batch, "n_tokens bigint, ids binary")


def decode(encoded_docs: DataFrame, codec: Codec) -> DataFrame:
    """Decode `(doc_id, ids)` rows to `(doc_id, text)`.

    Null `ids` decode to an empty string, unknown token ids are skipped, and an incomplete UTF-8
    sequence becomes U+FFFD.
    """

    def decode_batch(ids: pa.Array):
        return (codec.decode(Ragged.from_binary(ids, ID_TYPE)),)

    return map_documents(
        encoded_docs, decode_batch, "text string", source="coalesce(ids, X'')"
    )


def round_trip(docs: DataFrame, codec: Codec) -> DataFrame:
    """Encode and decode in one pass, returning the `encode` columns plus the `decoded` text."""

    def round_trip_batch(texts: pa.Array):
        ids = codec.encode(texts)
        return ids.lengths, ids.to_binary(ID_TYPE), codec.decode(ids)

    return map_documents(
        docs, round_trip_batch, "n_tokens bigint, ids binary, decoded string"
    )


@functools.lru_cache(maxsize=2)
def _load_tokenizer(name: str) -> ByteLevelBpe:
    return ByteLevelBpe(Path(SparkFiles.get(name)).read_bytes())


@functools.lru_cache(maxsize=2)
def _load_lexicon(name: str) -> Transducer:
    return Transducer(SparkFiles.get(name))
