"""Word shingle sets, SuperMinHash signatures (Ertl, 2017) and exact intersection sizes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ladinglab.llm.arrays import (
    Ragged,
    Words,
    distinct,
    mix64,
    prefix_sums,
    concat_ranges,
)

SIGNATURE_SLOTS = 128
SLOT_TYPE = "<u2"

_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_EMPTY_SLOT = np.iinfo(np.uint64).max
_COLUMNS_PER_CHUNK = 4096


def shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return the sorted 64-bit hashes of each text's distinct shingles of `shingle_words` words.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer words yields one
    shingle containing all of them; a text with no words yields none.
    """
    words = Words.between_spaces(pc.ascii_lower(texts))
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_pylist()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that shingles do not cross text boundaries.
    lengths = words.codes.lengths
    starts = prefix_sums(lengths + shingle_words)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = hashes[words.codes.values]
    shingles = np.zeros_like(padded)
    for offset in range(shingle_words):
        shingles = mix64(shingles + np.roll(padded, -offset))
    ends = starts[:-1] + np.maximum(lengths - shingle_words + 1, lengths > 0)
    return Ragged.from_rows(
        [distinct(shingles[start:end]) for start, end in zip(starts, ends)]
    )


def signatures(sets: Ragged) -> np.ndarray:
    """Compute a signature of `SIGNATURE_SLOTS` slots per set, for estimating Jaccard similarity.

    Two signatures match in a slot with probability equal to the similarity of their sets. Each
    element draws its own permutation of the slots and hashes to `j + fraction` for the j-th one; a
    slot keeps its minimum hash, of which 16 bits are stored. Since an element uses each rank only
    once, the minima are spread across elements more evenly than with independent hashes, which
    lowers the variance. A set exits early once all its slots are filled, as later hashes are larger.
    """
    n_slots = SIGNATURE_SLOTS
    min_hashes = np.full((len(sets), n_slots), _EMPTY_SLOT)
    permutations = np.tile(np.arange(n_slots, dtype=np.uint8), len(sets.values))
    elements = sets.values
    set_ids = sets.owners
    offsets = np.arange(len(sets.values)) * n_slots
    for rank in range(n_slots):
        draws = mix64(elements + np.uint64((rank + 1) * _GOLDEN_RATIO % 2**64))
        swaps = (
            offsets
            + rank
            + ((draws >> 32) * np.uint64(n_slots - rank) >> 32).astype(np.int64)
        )
        slot_ids = permutations[swaps]
        permutations[swaps] = permutations[offsets + rank]
        hashes = draws & 0xFFFFFFFF | np.uint64(rank << 32)
        np.minimum.at(min_hashes.ravel(), set_ids * n_slots + slot_ids, hashes)

        is_active = (min_hashes.max(axis=1) == _EMPTY_SLOT)[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        offsets = offsets[is_active]
        if not len(elements):
            break
    return min_hashes.astype(SLOT_TYPE)


def intersection_sizes(sets: Ragged) -> np.ndarray:
    """Return a square matrix of exact pairwise intersection sizes, valid off the diagonal."""
    _, elements, counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    set_ids = sets.owners[is_shared[elements]]
    columns = (np.cumsum(is_shared) - 1)[elements[is_shared[elements]]]
    n_shared = int(is_shared.sum())

    sizes = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, n_shared, _COLUMNS_PER_CHUNK):
        incidence = np.zeros(
            (len(sets), min(_COLUMNS_PER_CHUNK, n_shared - start)), np.float32
        )
        in_chunk = (columns >= start) & (columns < start + _COLUMNS_PER_CHUNK)
        incidence[set_ids[in_chunk], columns[in_chunk] - start] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    return sizes
