"""Flat-array representations of numeric lists and tokenized text, for vectorized processing."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def prefix_sums(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of `lengths` with a leading 0."""
    sums = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=sums[1:])
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `starts[i] .. starts[i] + lengths[i] - 1`."""
    offsets = prefix_sums(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is faster here than hash-based `np.unique`."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most `limit`. Oversized rows get their own slice."""
    offsets = prefix_sums(sizes)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


@dataclass(frozen=True)
class Ragged:
    """Ragged array of variable-length rows; row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(cls, array: pa.Array, dtype="u1") -> "Ragged":
        """View a string or binary array as rows of `dtype` values. It must not contain nulls."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_owners(
        cls, row_indices: np.ndarray, values: np.ndarray, rows: int
    ) -> "Ragged":
        """Group values into rows by `row_indices`, preserving their order within each row."""
        order = np.argsort(row_indices, kind="stable")
        return cls(values[order], prefix_sums(np.bincount(row_indices, minlength=rows)))

    @classmethod
    def from_rows(cls, rows: Sequence[np.ndarray]) -> "Ragged":
        """Build a ragged array from one or more row arrays."""
        return cls(
            np.concatenate(rows), prefix_sums(np.array([len(row) for row in rows]))
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        bounds = self.offsets.tolist()
        return (self.values[start:end] for start, end in zip(bounds, bounds[1:]))

    def __getitem__(self, rows: slice) -> "Ragged":
        offsets = self.offsets[rows.start : rows.stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def substitute(self, lookup: "Ragged") -> "Ragged":
        """Replace each value `v` with all values in row `v` of `lookup`."""
        starts = lookup.offsets[self.values]
        lengths = lookup.offsets[1:][self.values] - starts
        return Ragged(
            lookup.values[concat_ranges(starts, lengths)],
            prefix_sums(lengths)[self.offsets],
        )

    def to_binary(self, dtype="u1") -> pa.Array:
        """Convert to an Arrow binary array, packing each row's values as `dtype`."""
        values = np.ascontiguousarray(self.values, dtype)
        buffers = [
            None,
            pa.py_buffer(self.offsets * values.itemsize),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded texts, so that each distinct word is processed only once.

    Each row of `codes` holds one text's words as indices into `vocabulary`.
    """

    vocabulary: pa.Array
    codes: Ragged

    @classmethod
    def from_lists(cls, word_lists: pa.Array) -> "Words":
        """Dictionary-encode lists of words, dropping empty strings."""
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
        offsets = prefix_sums(word_lists.value_lengths().to_numpy())
        offsets -= np.searchsorted(empty_indices, offsets)
        return cls(
            encoded.dictionary,
            Ragged(np.delete(codes, empty_indices).astype(np.int64), offsets),
        )

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_letters(cls, texts: pa.Array) -> "Words":
        """Split texts into lowercase runs of letters, including their combining marks."""
        chunks = cls.between_spaces(texts)
        word_lists = pc.split_pattern_regex(
            pc.utf8_lower(chunks.vocabulary), r"(?:[^\pL\pM]\pM*)+"
        )
        words = cls.from_lists(word_lists)
        return cls(words.vocabulary, chunks.codes.substitute(words.codes))
