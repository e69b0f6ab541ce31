"""Read and write a tokenized corpus as compact binary files, sorted by `doc_id`.

Token ids are remapped to their corpus-wide frequency rank, so that most fit in one byte, and then
encoded with `streamvbyte`. All numbers are little-endian. Directory layout:

    ranks.bin       rank-to-id lookup table, as unsigned 32-bit integers
    tokens-*.bin    a `_HEADER`, an `_ENTRY` per document, all control bytes, all data bytes
    manifest/       a Parquet table listing the token files and their starting token offsets

The manifest is written last and lists only files from successful tasks, so a lost executor can at
worst leave orphaned files.
"""

from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from ladinglab.llm import streamvbyte
from ladinglab.llm.arrays import Ragged, bounded_slices
from ladinglab.llm.columns import SLICE_BYTES, slice_batches, map_batches, map_documents
from ladinglab.llm.word_encoder import WordEncoder
from ladinglab.operators.components import coalesce_batches
from ladinglab.operators.ranking import with_preceding_sums
from ladinglab.sources import files
from ladinglab.sources.scratch import materialize, releasing_steps
from ladinglab.sources.shipping import distribute_file

_MAGIC = b"LLTOKEN1"
_HEADER = np.dtype([("magic", "S8"), ("documents", "<u8")])
_ENTRY = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("lacks_id", "?")])


@releasing_steps()
def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int,
    file_bytes: int = 32 << 20,
) -> None:
    """Tokenize each text, append `end_id`, and write the ids to `folder`, which must not exist.

    `tokenizer_path` is a `tokenizers` JSON file and only needs to be readable by this process.
    `folder` must be accessible to both Spark and PyArrow on every node. A null or empty text
    produces only `end_id`. No rows are dropped: null `doc_id`s sort first and duplicate `doc_id`s
    are adjacent.
    """
    spark = docs.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already.")
    tokenizer_json = Path(tokenizer_path).read_bytes()
    vocab_size = (
        max(end_id, *Tokenizer.from_buffer(tokenizer_json).get_vocab().values()) + 1
    )
    id_type = "H" if vocab_size <= 1 << 16 else "I"
    tokenize = partial(
        _tokenize, distribute_file(spark, tokenizer_json, ".json"), id_type, end_id
    )
    tokenized = materialize(map_documents(docs, tokenize, "ids binary"))

    rank_to_id = _ids_by_frequency(tokenized, id_type, vocab_size)
    files.write_bytes(spark, f"{folder}/ranks.bin", rank_to_id.astype("<u4").tobytes())
    compress = partial(_compress, id_type, np.argsort(rank_to_id).astype("<u4"))
    compressed = map_documents(
        tokenized, compress, "n_tokens bigint, control binary, data binary", "ids"
    )

    sort_keys = ["doc_id", "checksum"]
    sorted_docs = (
        compressed.selectExpr("*", "crc32(data) AS checksum")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write = partial(_write_files, files.to_uri(spark, folder), file_bytes)
    file_stats = map_batches(
        sorted_docs, write, "part int, file string, documents int, tokens bigint"
    )
    manifest = with_preceding_sums(
        materialize(file_stats), "part", ["file"], start="tokens"
    )
    manifest.drop("part").write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files into one row per document: `doc_id`, `start`, `n_tokens` and `ids`.

    `start` is the document's token offset in the corpus, and `ids` is a binary column of packed
    unsigned 32-bit integers. A truncated file or an unrecognized format raises an error.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    return map_batches(
        manifest.repartitionByRange(manifest.count() or 1, "start"),
        partial(_read_files, files.to_uri(spark, folder)),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


@lru_cache(maxsize=1)
def _load_encoder(tokenizer_file: str, id_type: str) -> WordEncoder:
    return WordEncoder(SparkFiles.get(tokenizer_file), id_type)


def _tokenize(
    tokenizer_file: str, id_type: str, end_id: int, texts: pa.Array
) -> tuple[pa.Array]:
    ids = _load_encoder(tokenizer_file, id_type).encode(texts)
    terminated_ids = np.insert(ids.values, ids.offsets[1:], end_id)
    return (
        Ragged(terminated_ids, ids.offsets + np.arange(len(ids) + 1)).to_binary(
            id_type
        ),
    )


def _ids_by_frequency(
    tokenized: DataFrame, id_type: str, vocab_size: int
) -> np.ndarray:
    """Return all vocabulary ids by descending frequency, breaking ties by ascending id."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, "ids"):
            counts += np.bincount(
                Ragged.from_binary(batch["ids"], id_type).values, minlength=vocab_size
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = map_batches(
        tokenized.select("ids"), count_tokens, "id bigint, n bigint"
    )
    ids, totals = map(
        np.asarray, partial_counts.groupBy("id").sum("n").toArrow().columns
    )
    frequencies = np.zeros(vocab_size, np.int64)
    frequencies[ids] = totals
    return np.argsort(-frequencies, kind="stable")


def _compress(id_type: str, ranks: np.ndarray, packed: pa.Array):
    ids = Ragged.from_binary(packed, id_type)
    control, data = streamvbyte.encode(Ragged(ranks.take(ids.values), ids.offsets))
    return ids.lengths, control.to_binary(), data.to_binary()


def _write_files(
    folder: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(folder)
    task = TaskContext.get()
    for file_index, batch in enumerate(coalesce_batches(batches, file_bytes)):
        entries = np.zeros(len(batch), _ENTRY)
        entries["doc_id"] = batch["doc_id"].fill_null(0).to_numpy()
        entries["lacks_id"] = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
        entries["n_tokens"] = batch["n_tokens"].to_numpy()
        file_name = (
            f"tokens-{task.partitionId():07}-{file_index:06}-{task.taskAttemptId()}.bin"
        )
        with fs.open_output_stream(f"{root}/{file_name}") as out:
            out.write(
                np.array((_MAGIC, len(batch)), _HEADER).tobytes() + entries.tobytes()
            )
            out.write(Ragged.from_binary(batch["control"]).values)
            out.write(Ragged.from_binary(batch["data"]).values)
        yield pa.record_batch(
            {
                "part": pa.array([task.partitionId()], pa.int32()),
                "file": [file_name],
                "documents": pa.array([len(batch)], pa.int32()),
                "tokens": [int(entries["n_tokens"].sum())],
            }
        )


def _read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(folder)

    def read_bytes(file_name: str) -> np.ndarray:
        with fs.open_input_file(f"{root}/{file_name}") as source:
            return np.frombuffer(source.read(), np.uint8)

    rank_to_id = read_bytes("ranks.bin").view("<u4")
    for file_info in (row for batch in batches for row in batch.to_pylist()):
        entries, control, data = _parse_token_file(
            read_bytes(file_info["file"]), file_info["file"]
        )
        lengths = entries["n_tokens"].astype(np.int64)
        starts = file_info["start"] + np.cumsum(lengths) - lengths
        doc_ids = pa.array(entries["doc_id"].copy(), mask=entries["lacks_id"].copy())
        for row_slice in bounded_slices(4 * lengths, SLICE_BYTES):
            ranks = streamvbyte.decode(
                lengths[row_slice], control[row_slice], data[row_slice]
            )
            ids = Ragged(rank_to_id.take(ranks.values), ranks.offsets).to_binary("<u4")
            columns = [doc_ids[row_slice], starts[row_slice], lengths[row_slice], ids]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def _parse_token_file(
    content: np.ndarray, file_name: str
) -> tuple[np.ndarray, Ragged, Ragged]:
    try:
        magic, n_docs = np.frombuffer(content, _HEADER, 1)[0].tolist()
        entries = np.frombuffer(content, _ENTRY, n_docs, _HEADER.itemsize)
        lengths = entries["n_tokens"].astype(np.int64)
        payload = content[_HEADER.itemsize + entries.nbytes :]
        control_size = ((lengths + 3) // 4).sum()
        control, data = streamvbyte.split_rows(
            lengths, payload[:control_size], payload[control_size:]
        )
    except (ValueError, IndexError, OverflowError) as error:
        raise ValueError(f"{file_name} is not a whole token file.") from error
    if magic != _MAGIC or data.offsets[-1] != len(data.values):
        raise ValueError(f"{file_name} is not a whole token file.")
    return entries, control, data
