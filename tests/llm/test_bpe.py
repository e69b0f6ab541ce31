import hashlib
import json
import random
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ladinglab.llm import bpe, queries
from ladinglab.llm.arrays import Ragged
from ladinglab.llm.byte_level import ByteLevelBpe
from ladinglab.llm.tables import read_table
from ladinglab.llm.transducer import Transducer, compile_transducer
from tests.llm.corpus import documents, make_edge_case_rows, ordered

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \n\t\xa0'''stremvld1!é", "  ", "<|endoftext|>", "aaa"]
)
TEXTS = st.lists(EDGE_CASE_FRAGMENTS | st.characters(codec="utf-8"), max_size=30).map(
    "".join
)


@pytest.fixture(scope="module")
def library(byte_level_path):
    return Tokenizer.from_file(byte_level_path)


@pytest.fixture(scope="module")
def rules(byte_level_path):
    return ByteLevelBpe(Path(byte_level_path).read_bytes())


def packed(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def build_transducer(output_dir: Path, lexicon: dict) -> Transducer:
    (output_dir / "lexicon").write_bytes(compile_transducer(lexicon))
    return Transducer(output_dir / "lexicon")


def look_up_token_ids(transducer: Transducer, words) -> list[list[int]]:
    return [
        ids.tolist() for ids in transducer.look_up(Ragged.from_binary(pa.array(words)))
    ]


def test_transducer_matches_only_lexicon_words(tmp_path):
    rng = random.Random(0)
    words = [
        bytes(rng.choices(b"\x00ab\xff", k=rng.randint(1, 6))) for _ in range(2000)
    ]
    lexicon = {word: rng.choices(range(3), k=rng.randint(1, 4)) for word in words[:700]}
    assert look_up_token_ids(build_transducer(tmp_path, lexicon), words) == [
        lexicon.get(w, []) for w in words
    ]
    assert look_up_token_ids(build_transducer(tmp_path, {}), [b"a", b""]) == [[], []]


def test_words_with_different_ids_share_suffix_states(tmp_path):
    lexicon = {
        bytes([first_byte]) + b"ing": [first_byte, 999] for first_byte in range(200)
    }
    transducer = build_transducer(tmp_path, lexicon)
    assert transducer.n_states == len("xing") + 2
    assert look_up_token_ids(transducer, [b"king", b"kin"]) == [[ord("k"), 999], []]


@settings(max_examples=400, deadline=None, derandomize=True)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_split_and_merge_match_reference_tokenizer(rules, library, texts):
    words = rules.split(pa.array(texts))
    merged = rules.merge(Ragged.from_binary(words.vocabulary))
    vocabulary = words.vocabulary.to_pylist()
    ids = [
        rules.added_words.get(w, row.tolist())
        for w, row in zip(vocabulary, merged, strict=True)
    ]
    for text, codes in zip(texts, words.codes, strict=True):
        assert [token_id for code in codes for token_id in ids[code]] == library.encode(
            text
        ).ids


def test_merge_of_very_long_word_matches_reference_tokenizer(rules, library):
    word = "".join(random.Random(0).choices(string.ascii_lowercase, k=300_000))
    ids = rules.merge(Ragged.from_binary(pa.array([word])))
    assert ids.values.tolist() == library.encode(word).ids


@pytest.mark.parametrize("lexicon_words", [0, 50, 100_000])
def test_edge_case_rows_round_trip_with_any_lexicon_size(
    spark, byte_level_path, library, lexicon_words
):
    docs = documents(spark, make_edge_case_rows())
    codec = bpe.compile_codec(docs, byte_level_path, lexicon_words)
    encodings = (
        (doc_id, library.encode(text or "").ids, text or "")
        for doc_id, text in make_edge_case_rows()
    )
    expected = [
        (doc_id, len(ids), packed(ids), text) for doc_id, ids, text in encodings
    ]
    assert ordered(bpe.round_trip(docs, codec).collect()) == ordered(expected)


def test_decoding_arbitrary_ids_matches_reference_tokenizer(
    spark, byte_level_path, library
):
    codec = bpe.compile_codec(documents(spark, []), byte_level_path)
    assert bpe.encode(documents(spark, []), codec).isEmpty()
    rng = random.Random(0)
    sequences = [
        [],
        [50256, 70_000, 13],
        *(rng.choices(range(400), k=12) for _ in range(200)),
    ]
    rows = [*enumerate(map(packed, sequences)), (None, None)]
    result = bpe.decode(spark.createDataFrame(rows, "doc_id long, ids binary"), codec)
    expected = [library.decode(ids, skip_special_tokens=False) for ids in sequences]
    assert dict(result.collect()) == dict(enumerate(expected)) | {None: ""}


def test_rejects_unsupported_tokenizers(word_level_path, byte_level_path):
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelBpe(Path(word_level_path).read_bytes())
    nfc_config = json.loads(Path(byte_level_path).read_bytes()) | {
        "normalizer": {"type": "NFC"}
    }
    with pytest.raises(ValueError, match="normalizer"):
        ByteLevelBpe(json.dumps(nfc_config))


def test_sample_corpus_digests_match_reference_tokenizer(spark, small_dir, library):
    def make_expected_row(doc_id: int, text: str) -> tuple:
        ids = library.encode(text, add_special_tokens=False).ids
        payloads = packed(ids), library.decode(ids, skip_special_tokens=False).encode()
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    docs = read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    result = queries.bpe_round_trip(spark, small_dir).collect()
    assert ordered(result) == ordered(make_expected_row(*row) for row in docs)
