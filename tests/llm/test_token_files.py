import itertools
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ladinglab.llm import queries, streamvbyte
from ladinglab.llm.arrays import Ragged
from ladinglab.llm.tables import read_table
from ladinglab.llm.token_files import read_token_files, write_token_files
from ladinglab.llm.word_encoder import WordEncoder
from tests.llm.corpus import documents, make_edge_case_rows, ordered, prose

NUMBERS = st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \n\xa0'stAΣİ1.,!=<|>\u0301\u0338", "<|endoftext|>"]
)
TEXTS = st.lists(EDGE_CASE_FRAGMENTS | st.characters(codec="utf-8"), max_size=20).map(
    "".join
)


def build_expected_layout(rows, tokenizer_path: str, end_id: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    sequences = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]
        for _, text in rows
    ]
    offsets = itertools.accumulate(map(len, sequences), initial=0)
    return [
        (doc_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for (doc_id, _), ids, offset in zip(rows, sequences, offsets)
    ]


def test_streamvbyte_encodes_expected_control_and_data_bytes():
    control, data = streamvbyte.encode(
        Ragged.from_rows([np.array([7, 0x100, 0x10000, 2**24, 9])])
    )
    assert control.values.tolist() == [0b11_10_01_00, 0]
    assert data.values.tolist() == [7, 0, 1, 0, 0, 1, 0, 0, 0, 1, 9, 0, 0, 0]


@given(st.lists(st.lists(NUMBERS, max_size=11), min_size=1, max_size=5))
def test_streamvbyte_round_trip(rows):
    numbers = Ragged.from_rows([np.array(row, np.uint32) for row in rows])
    decoded = streamvbyte.decode(numbers.lengths, *streamvbyte.encode(numbers))
    assert [row.tolist() for row in decoded] == rows


def test_word_encoder_matches_full_text_tokenization(word_level_path):
    tokenizer = Tokenizer.from_file(word_level_path)
    encoder = WordEncoder(word_level_path, "H")

    @settings(max_examples=500, deadline=None, derandomize=True)
    @given(st.lists(TEXTS, min_size=1, max_size=4))
    def assert_token_ids_match(texts):
        actual = [ids.tolist() for ids in encoder.encode(pa.array(texts))]
        assert actual == [tokenizer.encode(text).ids for text in texts]

    assert_token_ids_match()


@pytest.mark.parametrize(
    "kind, end_id", [("word_level_path", 2), ("byte_level_path", 70_000)]
)
def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, tmp_path, request, kind, end_id
):
    rng = random.Random(0)
    tokenizer_path = request.getfixturevalue(kind)
    rows = [
        (rng.randrange(-(2**63), 2**63), prose(rng, 20)) for _ in range(200)
    ] + make_edge_case_rows()
    output_dir = str(tmp_path / "token files")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    )
    write_token_files(documents(spark, rows), tokenizer_path, output_dir, end_id)

    expected = build_expected_layout(rows, tokenizer_path, end_id)
    assert ordered(read_token_files(spark, output_dir).collect()) == ordered(expected)
    assert spark.read.parquet(f"{output_dir}/manifest").count() > 1
    token_counts = Counter(
        np.frombuffer(b"".join(row[3] for row in expected), "<u4").tolist()
    )
    ranks = np.fromfile(f"{output_dir}/ranks.bin", "<u4").tolist()
    assert ranks == sorted(
        range(len(ranks)), key=lambda token_id: -token_counts[token_id]
    )


def test_reader_ignores_orphan_files_and_rejects_truncated_files(
    spark, tmp_path, word_level_path
):
    output_dir = tmp_path / "tokens"
    write_token_files(
        documents(spark, [(1, "kalo mi")]), word_level_path, str(output_dir), 2
    )
    (token_file,) = output_dir.glob("tokens-*.bin")
    # Simulate an orphan file left by a failed task, then a truncated token file.
    (output_dir / "tokens-0000000-000000-stray.bin").write_bytes(
        token_file.read_bytes()[:9]
    )
    assert read_token_files(spark, str(output_dir)).count() == 1
    token_file.write_bytes(token_file.read_bytes()[:-1])
    with pytest.raises(Exception, match="not a whole token file"):
        read_token_files(spark, str(output_dir)).collect()


def test_writer_accepts_empty_corpus_and_rejects_existing_dir(
    spark, tmp_path, word_level_path
):
    output_dir = str(tmp_path / "tokens")
    write_token_files(documents(spark, []), word_level_path, output_dir, 2)
    assert read_token_files(spark, output_dir).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), word_level_path, output_dir, 2)


def test_sample_corpus_digests_match_expected_checksums(
    spark, small_dir, word_level_path
):
    rows = read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in build_expected_layout(rows, word_level_path, 2)
    ]
    assert ordered(queries.token_file_digests(spark, small_dir).collect()) == ordered(
        expected
    )
