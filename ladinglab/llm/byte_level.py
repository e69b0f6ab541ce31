"""Vectorized byte-level BPE tokenization for batches of texts or words."""

import functools
import json
import re

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from ladinglab.llm.arrays import Ragged, Words, prefix_sums

# Contraction suffixes that, with their leading apostrophe, are split off as separate words.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_UNKNOWN, _LETTER, _DIGIT, _OTHER, _SPACE = range(5)
_NO_MERGE = np.iinfo(np.int64).max


class ByteLevelBpe:
    """A tokenizer that loads a `tokenizers` JSON definition and produces identical token ids."""

    def __init__(self, definition: str | bytes) -> None:
        spec = json.loads(definition)
        _check_supported(spec)
        vocab = spec["model"]["vocab"]
        alphabet = _byte_alphabet()
        self._added = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(
            (token.decode() for token in self._added), key=len, reverse=True
        )
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {token_id: token for token, token_id in self._added.items()}
        id_to_bytes |= {
            i: bytes(map(char_to_byte.get, t))
            for t, i in vocab.items()
            if i not in id_to_bytes
        }
        tokens = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)
        ]
        self._tokens = Ragged.from_binary(pa.array(tokens, pa.binary()))
        self._byte_ids = np.array([vocab[char] for char in alphabet])

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )
        self._may_join = np.zeros((256, 256), bool)
        for left, right in merges:
            self._may_join[char_to_byte[left[-1]], char_to_byte[right[0]]] = True

    def split(self, texts: pa.Array) -> Words:
        """Pre-tokenize texts into binary words for merging. Each added token is a separate word."""
        segments = [self._around_added.split(text) for text in texts.to_pylist()]
        flat_segments = [segment for parts in segments for segment in parts]
        joined = "".join(flat_segments)
        bounds = prefix_sums(np.array([len(segment) for segment in flat_segments]))
        first_segments = prefix_sums(np.array([len(parts) for parts in segments]))

        is_word_start = _find_word_starts(
            np.frombuffer(joined.encode("utf-32-le"), "<u4"), bounds
        )
        for first_idx, parts in zip(first_segments, segments):
            for added_idx in range(first_idx + 1, first_idx + len(parts), 2):
                is_word_start[bounds[added_idx] + 1 : bounds[added_idx + 1]] = False
        word_starts = np.flatnonzero(is_word_start)

        data = np.frombuffer(joined.encode(), np.uint8)
        byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        encoded = (
            Ragged(data, byte_offsets[word_starts]).to_binary().dictionary_encode()
        )
        offsets = np.searchsorted(word_starts, bounds[first_segments])
        return Words(
            encoded.dictionary,
            Ragged(encoded.indices.to_numpy().astype(np.int64), offsets),
        )

    @property
    def added_words(self) -> dict[bytes, list[int]]:
        """Mapping of added tokens, which bypass BPE merging, to their ids."""
        return {token: [token_id] for token, token_id in self._added.items()}

    def merge(self, words: Ragged) -> Ragged:
        """Encode words of bytes as token ids, applying each segment's best-ranked merge per pass.

        Words are first split between bytes that no merge joins, so long words need few passes.
        """
        is_boundary = np.ones(len(words.values) + 1, bool)
        is_boundary[1:-1] = ~self._may_join[words.values[:-1], words.values[1:]]
        is_boundary[words.offsets] = True
        segments = Ragged(words.values, np.flatnonzero(is_boundary))

        symbols = self._byte_ids[segments.values]
        segment_ids = segments.owners
        done_segment_ids = [segment_ids[:0]]
        done_symbols = [symbols[:0]]
        while len(symbols):
            ranks = self._pairs.get_indexer(symbols[:-1] << 32 | symbols[1:])
            ranks[(ranks < 0) | (segment_ids[:-1] != segment_ids[1:])] = _NO_MERGE
            ranks = np.append(ranks, _NO_MERGE)
            starts = np.flatnonzero(np.diff(segment_ids, prepend=-1))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(ranks))
            )
            is_active = min_ranks != _NO_MERGE
            done_segment_ids.append(segment_ids[~is_active])
            done_symbols.append(symbols[~is_active])

            # For overlapping pairs, as in "aaa", merge every other occurrence from the left.
            positions = np.flatnonzero(is_active & (ranks == min_ranks))
            run_starts = np.maximum.accumulate(
                positions * (np.diff(positions, prepend=-2) > 1)
            )
            positions = positions[(positions - run_starts) % 2 == 0]
            symbols[positions] = self._merged[ranks[positions]]
            is_active[positions + 1] = False
            symbols = symbols[is_active]
            segment_ids = segment_ids[is_active]
        ids = Ragged.from_owners(
            *map(np.concatenate, (done_segment_ids, done_symbols)), len(segments)
        )
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(segments.offsets, words.offsets)]
        )

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of ids to text, skipping unknown ids and replacing invalid UTF-8."""
        clipped_ids = Ragged(np.minimum(ids.values, len(self._tokens) - 1), ids.offsets)
        byte_strings = clipped_ids.substitute(self._tokens).to_binary().to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in byte_strings], pa.string()
        )


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE tokenizers without a normalizer are supported."
        )


def _byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character, remapping space and non-printable bytes."""
    placeholders = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(placeholders)
        for c in map(chr, range(256))
    ]


def _find_word_starts(code_points: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a word-start mask over the code points, with one extra entry for the end position.

    Texts start at `text_offsets`. A word is a contraction; a run of letters, of digits or of other
    symbols with an optional leading space; or a whitespace run, minus its last character if a
    word follows.
    """
    char_classes = _classify_code_points(code_points)
    is_text_start = np.zeros(len(code_points) + 3, bool)
    is_text_start[text_offsets] = True
    is_word_start = is_text_start[: len(code_points) + 1].copy()
    is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    last_spaces = np.flatnonzero(
        (char_classes == _SPACE) & is_word_start[1:] & ~is_text_start[1:-2]
    )
    is_word_start[last_spaces] = True
    is_word_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for offset, char in enumerate(suffix, 1):
            positions = positions[~is_text_start[positions + offset]]
            positions = positions[code_points[positions + offset] == ord(char)]
        is_word_start[positions + 1] = False
        is_word_start[positions + 1 + len(suffix)] = True
    return is_word_start


@functools.cache
def _char_class_cache() -> np.ndarray:
    return np.full(0x110000, _UNKNOWN, np.uint8)


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point.

    Unicode tables differ between libraries, so each character is classified on first use by
    checking which probe character the `tokenizers` library keeps in the same word.
    """
    cache = _char_class_cache()
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    probes = {_LETTER: "a", _DIGIT: "1", _OTHER: "!"}
    for code_point in np.unique(
        code_points[cache.take(code_points) == _UNKNOWN]
    ).tolist():
        matches = (
            kind
            for kind, probe in probes.items()
            if len(split(probe + chr(code_point))) == 1
        )
        cache[code_point] = next(matches, _SPACE)
    return cache.take(code_points)
