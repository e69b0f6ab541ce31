"""A caching wrapper around the `tokenizers` library that avoids re-encoding repeated words."""

import os
import string
from array import array
from functools import partial

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ladinglab.llm.arrays import Ragged, Words

_MAX_CACHED_WORDS = 1_250_000
_TEXTS_PER_CALL = 64


class WordEncoder:
    """Encodes texts to ids of `array` type `id_type`, with no special tokens, truncation or padding.

    If the tokenizer discards whitespace, encoding word by word gives the same ids as encoding the
    full text. Splitting punctuation from the preceding word may also leave the ids unchanged. Both
    properties are detected with probe strings; whitespace-sensitive tokenizers get full texts.
    """

    def __init__(self, path: str, id_type: str) -> None:
        # Spark allocates one core per task, so the library must not start a thread per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = id_type
        self._known: dict[str, bytes] = {}

        added_tokens = " ".join(
            t.content for t in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = " It's 12,\tor  so.\r\n\nThe\v(end\f) " + added_tokens
        self._by_word = self._is_sum_of(probe, probe.split())
        punctuation = (char for char in string.punctuation if char not in added_tokens)
        self._is_loose = _byte_mask(
            c for c in punctuation if self._is_sum_of(f"it{c}s", ["it", f"{c}s"])
        )
        self._is_letter = _byte_mask(string.ascii_letters)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids for each text."""
        if not self._by_word:
            return self._unpacked(self._packed(texts.to_pylist()))
        if len(self._known) > _MAX_CACHED_WORDS:
            self._known.clear()
        words = Words.between_spaces(self._with_marks_apart(texts))
        vocab = words.vocabulary.to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self._known.get, vocab))
        cache_misses = [i for i, ids in enumerate(packed) if ids is None]
        for i, ids in zip(
            cache_misses, self._packed([vocab[i] for i in cache_misses]), strict=True
        ):
            packed[i] = self._known[vocab[i]] = ids
        return words.codes.substitute(self._unpacked(packed))

    def _with_marks_apart(self, texts: pa.Array) -> pa.Array:
        """Split off punctuation (`word,` becomes `word ,`) to reduce the distinct word count."""
        data = Ragged.from_binary(texts)
        punct_positions = np.flatnonzero(self._is_loose.take(data.values))
        splits = punct_positions[self._is_letter[data.values[punct_positions - 1]]]
        offsets = data.offsets + np.searchsorted(splits, data.offsets)
        return (
            Ragged(np.insert(data.values, splits, ord(" ")), offsets)
            .to_binary()
            .view(pa.string())
        )

    def _is_sum_of(self, text: str, pieces: list[str]) -> bool:
        return self._packed([text])[0] == b"".join(self._packed(pieces))

    def _packed(self, texts: list[str]) -> list[bytes]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        batches = (
            encode(texts[i : i + _TEXTS_PER_CALL])
            for i in range(0, len(texts), _TEXTS_PER_CALL)
        )
        return [
            array(self._id_type, encoding.ids).tobytes()
            for batch in batches
            for encoding in batch
        ]

    def _unpacked(self, packed: list[bytes]) -> Ragged:
        return Ragged.from_binary(pa.array(packed, pa.large_binary()), self._id_type)


def _byte_mask(characters) -> np.ndarray:
    return np.isin(np.arange(256), list(map(ord, characters)))
