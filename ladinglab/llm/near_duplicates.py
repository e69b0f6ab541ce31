"""Near-duplicate detection using SuperMinHash, LSH banding, verification and union-find.

1. Documents with identical shingle sets are deduplicated.
2. Signatures are split into bands, and documents that match in a band share a *bucket*.
3. Each document's *anchor* is the smallest id in its largest bucket. Documents with the same anchor
   are partitioned into *blocks* of bounded size, and each block is verified on full shingle sets.
   This connects most components, at a cost proportional to their size.
4. Buckets that still span several components are searched for edges between them, in tiles of
   signatures. A document then *probes* each block that holds a candidate match, for verification.

Verification returns only a spanning forest, so no step enumerates all pairs in a component, and
bucket sizes are not capped. At similarity 0.8, the false negative rate from banding and signature
filtering is below one in a million.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from ladinglab.functions.expressions import named_columns
from ladinglab.llm.arrays import Ragged, bounded_slices, distinct, prefix_sums
from ladinglab.llm.bloom import bloom_semi_join
from ladinglab.llm.columns import SLICE_BYTES, TEXT, map_batches, map_documents
from ladinglab.llm.superminhash import (
    SIGNATURE_SLOTS,
    SLOT_TYPE,
    intersection_sizes,
    shingle_sets,
    signatures,
)
from ladinglab.operators.components import connected_components, star_edges, union_find
from ladinglab.operators.ranking import first_per_group
from ladinglab.sources.scratch import materialize, materialized

# False negative rate at the threshold, allowed separately for banding and signature filtering.
MISS_RATE = 5e-7

# Minimum size counted per document, which also bounds the number of documents in a block.
_MIN_DOC_BYTES = 2048


@materialized
def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    block_bytes: int = 1 << 20,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    Documents are linked if the Jaccard similarity of their `shingle_sets` is at least `similarity`.
    `component_id` is the smallest id in the connected component, and that document is `kept`. Null
    ids, null texts and texts without words are never linked. Rows that share an id are treated as
    one document, linked through any of its texts. `block_bytes` (text per block) and `tile_rows`
    (signatures per tile) control how the work is partitioned and do not affect the result.
    """
    if shingle_words < 1 or not 0.2 <= similarity <= 1:
        raise ValueError(
            "Shingles need a word or more, and the similarity must be 0.2 to 1."
        )
    schema = "n_shingles bigint, bytes bigint, fingerprint binary, signature binary"
    doc_signatures = materialize(
        map_documents(docs, partial(_compute_signatures, shingle_words), schema)
    )
    valid_docs = doc_signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
    exact_edges = star_edges(
        valid_docs.selectExpr("doc_id AS node", "fingerprint AS key")
    )
    unique_docs = materialize(
        first_per_group(valid_docs, ["fingerprint"], ["doc_id", "bytes"])
    )

    members = _bucket_members(unique_docs, max_band_width(similarity))
    candidates = _assign_blocks(members, unique_docs, block_bytes)
    texts = _get_candidate_texts(docs, candidates)
    verify_tiles = partial(_find_verified_edges, texts, shingle_words, similarity)

    components = connected_components(
        exact_edges.union(verify_tiles(_build_anchor_tiles(candidates)))
    )
    candidates = materialize(_with_component(candidates, components))
    probes = _find_block_probes(members, candidates, similarity, tile_rows)
    probe_edges = verify_tiles(_build_probe_tiles(probes, candidates, block_bytes))
    components = connected_components(probe_edges.union(components))
    return _with_component(
        doc_signatures.select("doc_id", "n_shingles"), components
    ).selectExpr("*", "doc_id <=> component_id AS kept")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return the original rows kept by `group_near_duplicates`, deduplicated by id and text.

    Only rows with a duplicate or null id are compared with each other. The rest are anti-joined
    against the excluded ids, which avoids a shuffle if those are small enough to broadcast.
    """
    flagged_ids = _find_dropped_or_duplicate_ids(docs, shingle_words, similarity)
    rows = docs.selectExpr("doc_id", "xxhash64(text) AS version", "struct(*) AS row")
    unique_id_rows = rows.filter("doc_id IS NOT NULL").join(
        flagged_ids, "doc_id", "left_anti"
    )
    duplicate_id_rows = rows.join(
        materialize(flagged_ids.filter("kept")), "doc_id", "left_semi"
    )
    rows_to_dedup = duplicate_id_rows.union(rows.filter("doc_id IS NULL"))
    deduplicated = first_per_group(rows_to_dedup, ["doc_id", "version"], ["version"])
    return unique_id_rows.union(deduplicated).select("row.*")


def max_band_width(similarity: float) -> int:
    """Return the largest band width that meets `MISS_RATE` for a pair at `similarity`."""
    widths = range(1, SIGNATURE_SLOTS + 1)
    return max(
        w for w in widths if (1 - similarity**w) ** (SIGNATURE_SLOTS // w) <= MISS_RATE
    )


def min_matching_slots(similarity: float) -> int:
    """Return the matching-slot threshold that meets `MISS_RATE` for a pair at `similarity`."""
    n = SIGNATURE_SLOTS
    pmf = [
        math.comb(n, k) * similarity**k * (1 - similarity) ** (n - k)
        for k in range(n + 1)
    ]
    return int(np.searchsorted(np.cumsum(pmf), MISS_RATE))


@materialized
def _find_dropped_or_duplicate_ids(
    docs: DataFrame, shingle_words: int, similarity: float
) -> DataFrame:
    groups = group_near_duplicates(docs, shingle_words, similarity)
    return (
        groups.groupBy("doc_id", "kept")
        .count()
        .filter("NOT kept OR count > 1")
        .drop("count")
    )


def _compute_signatures(shingle_words: int, texts: pa.Array):
    sets = shingle_sets(texts, shingle_words)
    return (
        sets.lengths,
        Ragged.from_binary(texts).lengths,
        [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        Ragged.from_rows(signatures(sets)).to_binary(SLOT_TYPE),
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.selectExpr(*df.columns, "coalesce(component, doc_id) AS component_id")


@materialized
def _bucket_members(signed: DataFrame, width: int) -> DataFrame:
    """Return `(bucket, band, doc_id, size, leader)` for buckets with at least two documents."""
    band_bytes = width * np.dtype(SLOT_TYPE).itemsize
    band_expr = f"explode(sequence(0, {SIGNATURE_SLOTS // width - 1})) AS band"
    bucket_expr = f"xxhash64(band, substr(signature, band * {band_bytes} + 1, {band_bytes})) AS bucket"
    banded = signed.selectExpr("*", band_expr).selectExpr(bucket_expr, "band", "doc_id")
    sizes = banded.groupBy("bucket").agg(
        *named_columns(size="count(*)", leader="min(doc_id)")
    )
    shared_buckets = materialize(sizes.filter("size > 1"))
    return bloom_semi_join(banded, shared_buckets, "bucket").join(
        shared_buckets, "bucket"
    )


def _assign_bins(df: DataFrame, key: str, block_bytes: int) -> DataFrame:
    """Hash each `key` group into size-based bins, adding bin index `place` and count `places`."""
    df = materialize(df)
    total_bytes = f"sum(least(greatest(bytes, {_MIN_DOC_BYTES}), {block_bytes}))"
    bin_counts = df.groupBy(key).agg(
        *named_columns(places=f"ceil({total_bytes} / {block_bytes})")
    )
    bin_expr = f"pmod(xxhash64({key}, doc_id), places) AS place"
    return df.join(materialize(bin_counts), key).selectExpr("*", bin_expr)


@materialized
def _assign_blocks(
    members: DataFrame, signed: DataFrame, block_bytes: int
) -> DataFrame:
    """Assign each member an `anchor`, `block` and `next_block`. An anchor's blocks form a ring."""
    anchored_docs = (
        members.groupBy("doc_id")
        .agg(*named_columns(anchor="min(struct(-size, leader)).leader"))
        .join(signed.select("doc_id", "bytes", "signature"), "doc_id")
    )
    return _assign_bins(anchored_docs, "anchor", block_bytes).selectExpr(
        *anchored_docs.columns,
        "xxhash64(anchor, place) AS block",
        "xxhash64(anchor, (place + 1) % places) AS next_block",
    )


def _get_candidate_texts(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    prefiltered = bloom_semi_join(docs.select("doc_id", "text"), candidates, "doc_id")
    candidate_docs = prefiltered.join(candidates, "doc_id", "left_semi")
    return materialize(
        candidate_docs.selectExpr("doc_id", f"{TEXT} AS text").distinct()
    )


def _build_anchor_tiles(candidates: DataFrame) -> DataFrame:
    """Tile each block with its anchor and ring neighbour so matches connect across blocks."""
    assignments = (("block", "doc_id"), ("block", "anchor"), ("next_block", "doc_id"))
    structs = ", ".join(
        f"struct({tile} AS tile, {member} AS doc_id)" for tile, member in assignments
    )
    return candidates.selectExpr(f"inline(array({structs}))")


def _build_probe_tiles(
    probes: DataFrame, candidates: DataFrame, block_bytes: int
) -> DataFrame:
    """Build tiles that pair each probed block with block-sized batches of its probe documents."""
    probe_docs = _assign_bins(probes, "block", block_bytes).selectExpr(
        "*", "xxhash64(block, place) AS tile"
    )
    block_docs = probe_docs.select("block", "tile").distinct().join(candidates, "block")
    return probe_docs.select("tile", "doc_id").union(
        block_docs.select("tile", "doc_id")
    )


def _find_block_probes(
    members: DataFrame, candidates: DataFrame, similarity: float, tile_rows: int
) -> DataFrame:
    """Return `(doc_id, bytes, block)` for candidate pairs that share a bucket but not a component.

    A bucket's largest component needs no internal comparisons. Only documents outside it are
    compared with all members, on a grid whose cells hold about `tile_rows` rows from each side.
    """
    members = members.select("bucket", "band", "doc_id")
    unresolved_buckets = (
        members.join(candidates, "doc_id")
        .groupBy("bucket", "component_id")
        .agg(*named_columns(n="count(*)", low="min(block)", high="max(block)"))
        .groupBy("bucket")
        .agg(
            *named_columns(
                largest="max(struct(n, component_id)).component_id",
                height=f"ceil((sum(n) - max(n)) / {tile_rows})",
                width=f"ceil(sum(n) / {tile_rows})",
                spread="min(low) != max(high)",
            )
        )
        .filter("height > 0 AND spread")
    )
    cell_template = "named_struct('cell', {} * width + {}, 'outsider', {})"
    member_cell = cell_template.format("i", "pmod(xxhash64(doc_id), width)", "false")
    probe_cell = cell_template.format("pmod(xxhash64(doc_id), height)", "i", "true")
    cell_assignments = (
        f"inline(transform(sequence(0, height - 1), i -> {member_cell}) || "
        f"if(component_id = largest, array(), transform(sequence(0, width - 1), i -> {probe_cell})))"
    )
    member_struct = (
        "struct(bigint(doc_id), bytes, component_id, block, outsider, signature)"
    )
    cells = (
        members.join(materialize(unresolved_buckets), "bucket")
        .join(candidates, "doc_id")
        .selectExpr("*", cell_assignments)
        .groupBy("bucket", "band", "cell")
        .agg(*named_columns(seats=f"collect_list({member_struct})"))
        .select("band", "seats")
    )
    schema = "doc_id bigint, bytes bigint, block bigint"
    return map_batches(
        cells, partial(_find_candidate_blocks, similarity), schema
    ).distinct()


def _find_candidate_blocks(
    similarity: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each probe in a cell, yield the other blocks with a candidate from another component.

    A candidate pair shares many buckets, so it is emitted only for its first matching band.
    """
    min_matches = min_matching_slots(similarity)
    width = max_band_width(similarity)
    for batch in batches:
        *scalar_fields, packed_signatures = batch["seats"].flatten().flatten()
        ids, sizes, components, blocks, is_probe = map(np.asarray, scalar_fields)
        slots = Ragged.from_binary(packed_signatures, SLOT_TYPE).values.reshape(
            -1, SIGNATURE_SLOTS
        )
        cells = Ragged(
            np.arange(len(ids)), prefix_sums(batch["seats"].value_lengths().to_numpy())
        )

        probe_rows, target_blocks = [], []
        for band, cell_rows in zip(batch["band"].to_pylist(), cells, strict=True):
            members = cell_rows[~is_probe[cell_rows]]
            member_slots = slots[members]
            for probe in cell_rows[is_probe[cell_rows]]:
                matches = members[
                    (member_slots == slots[probe]).sum(axis=1) >= min_matches
                ]
                matches = matches[
                    (components[matches] != components[probe])
                    & (blocks[matches] != blocks[probe])
                ]
                prefix_equal = (slots[matches] == slots[probe])[:, : band * width]
                matched_earlier = (
                    prefix_equal.reshape(len(matches), band, width)
                    .all(axis=2)
                    .any(axis=1)
                )
                matched_blocks = distinct(blocks[matches[~matched_earlier]]).tolist()
                probe_rows += [probe] * len(matched_blocks)
                target_blocks += matched_blocks
        columns = [
            ids[probe_rows],
            sizes[probe_rows],
            pa.array(target_blocks, pa.int64()),
        ]
        yield pa.record_batch(columns, ["doc_id", "bytes", "block"])


def _find_verified_edges(
    texts: DataFrame, shingle_words: int, similarity: float, seats: DataFrame
) -> DataFrame:
    """Return spanning edges `(a, b)` of the verified matches per tile of `seats (tile, doc_id)`."""
    tiles = (
        seats.distinct()
        .join(texts, "doc_id")
        .repartition("tile")
        .groupBy("tile")
        .agg(
            *named_columns(
                seats="collect_list(struct(doc_id, text))",
                bytes="sum(octet_length(text))",
            )
        )
        .filter("size(seats) > 1")
    )
    threshold = Fraction(similarity).limit_denominator(1_000_000)
    return map_batches(
        tiles,
        partial(_compute_spanning_edges, shingle_words, threshold),
        "a bigint, b bigint",
    )


def _compute_spanning_edges(
    shingle_words: int, threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in bounded_slices(batch["bytes"].to_numpy(), SLICE_BYTES):
            tiles = batch["seats"][rows]
            ids, texts = tiles.flatten().flatten()
            ids, sets = ids.to_numpy().astype(np.int64), shingle_sets(
                texts, shingle_words
            )
            offsets = prefix_sums(tiles.value_lengths().to_numpy())
            tile_slices = map(slice, offsets, offsets[1:])
            roots = np.concatenate(
                [_min_component_ids(ids[t], sets[t], threshold) for t in tile_slices]
            )
            yield pa.record_batch({"a": roots[roots != ids], "b": ids[roots != ids]})


def _min_component_ids(
    ids: np.ndarray, sets: Ragged, threshold: Fraction
) -> np.ndarray:
    intersection = intersection_sizes(sets)
    union = sets.lengths[:, None] + sets.lengths - intersection
    is_similar = intersection * threshold.denominator >= union * threshold.numerator
    a, b = np.nonzero(np.triu(is_similar & (intersection > 0), 1))
    unique_ids, inverse = np.unique(ids, return_inverse=True)
    return unique_ids[union_find(inverse[a], inverse[b], len(unique_ids))][inverse]
