"""Exact top-k inner product search that prunes candidates using a table of pivot distances.

The method is LAESA (Mico, Oncina and Vidal, 1994). For any pivot p, the distance between a query q
and a candidate x is at least |d(q, p) - d(x, p)|. Since q.x = (|q|^2 + |x|^2 - d(q, x)^2) / 2, the
largest such lower bound gives an upper bound on the score. Candidates are scored in descending
order of upper bound until the next bound is below the k-th best score. Pruning is effective for
clustered vectors and saves little for random ones. The result is exact either way.

Candidates and queries are hash-partitioned into blocks, each candidate block builds its own pivot
table, and only the top k results per query and block are shuffled.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ladinglab.operators.ranking import top_per_group
from ladinglab.sources.scratch import materialize, materialized
from ladinglab.sources.shipping import distribute_library

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)

# Dtypes from fastest to widest, each with a limit up to which it represents all integers exactly.
_MAX_EXACT_INTEGER = {np.float32: 2**24, np.float64: 2**53, np.int64: 2**62}


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantize `(vec_id, embedding)` to integer `(vec_id, vector)` using `floor(scale * x)`.

    Drops embeddings that are null or contain a null or non-finite value.
    """
    is_finite = "forall(embedding, x -> abs(double(x)) < double('Infinity'))"
    vector = f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    return (
        embeddings.select("vec_id", "embedding")
        .filter(is_finite)
        .selectExpr("vec_id", vector)
    )


@materialized
def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    pivots: int = 32,
    block_candidates: int = 8192,
    block_queries: int = 1024,
) -> DataFrame:
    """Return the top `k` candidates per query: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs are `(vec_id, vector)` with integer vectors. A query never matches its own id, ties
    are broken by the smaller id, and all candidates are returned if there are fewer than `k`. Rows
    with a null id, vector or component are dropped, inputs are deduplicated, and shorter vectors
    are zero-padded. Raises an error if a norm is so large that scores could overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be 1 or more.")
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    grid_rows = math.ceil(queries.count() / block_queries) or 1
    grid_cols = math.ceil(candidates.count() / block_candidates) or 1

    def assign_block(n_blocks: int) -> str:
        return f"int(pmod(xxhash64(vec_id, vector), {n_blocks}))"

    def replicate(n_blocks: int) -> str:
        return f"explode(sequence(0, {n_blocks - 1}))"

    query_blocks = queries.selectExpr(
        "*", f"{assign_block(grid_rows)} AS y", f"{replicate(grid_cols)} AS x"
    )
    candidate_blocks = candidates.selectExpr(
        "*", f"{replicate(grid_rows)} AS y", f"{assign_block(grid_cols)} AS x"
    )

    def search_block_pair(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_block(query_block, candidate_block, k, pivots)

    block_pairs = query_blocks.groupBy("y", "x").cogroup(
        candidate_blocks.groupBy("y", "x")
    )
    distribute_library(queries.sparkSession)
    hits = block_pairs.applyInArrow(
        search_block_pair, "query_id bigint, vec_id bigint, score bigint"
    )
    top_hits = top_per_group(hits, ["query_id"], ["score DESC", "vec_id"], k)
    return top_hits.select("query_id", "rank", "vec_id", "score")


class PivotTable:
    """An index over one block of candidates, storing the distance from each to every pivot."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, n_pivots: int) -> None:
        self.ids, self.vectors = ids, vectors
        self.squares = _squared_norms(vectors)
        self.scored = 0

        # Select pivots by farthest-first traversal, starting with the origin.
        pivots = [np.zeros_like(vectors[0])]
        distances = [np.sqrt(self.squares)]
        min_distances = distances[0]
        while len(pivots) < n_pivots and min_distances.any():
            pivots.append(vectors[min_distances.argmax()])
            distances.append(np.sqrt(_squared_norms(vectors - pivots[-1])))
            min_distances = np.minimum(min_distances, distances[-1])
        self.pivots = np.array(pivots)
        self.distances = np.array(distances, np.float32)
        self._largest_square = self.squares.max()

    def caps(self, query: np.ndarray) -> np.ndarray:
        """Return an upper bound on each candidate's score, allowing for rounding error."""
        squared_distances = _squared_norms(self.pivots - query)
        diffs = self.distances - np.sqrt(squared_distances, dtype=np.float32)[:, None]
        lower_bounds = np.abs(diffs, out=diffs).max(axis=0)
        tolerance = 1e-5 * (self._largest_square + squared_distances[0])
        return (self.squares - lower_bounds**2 + (squared_distances[0] + tolerance)) / 2

    def search(
        self, query: np.ndarray, k: int, query_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` ids and scores, best first. `scored` counts the inner products."""
        upper_bounds = self.caps(query)
        pending = np.argsort(upper_bounds)[::-1]
        pending = pending[self.ids[pending] != query_id]
        top_indices, scores = pending[:0], query[:0]
        threshold, batch_size = -math.inf, 4 * k
        while len(pending) and upper_bounds[pending[0]] >= threshold:
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            batch = batch[upper_bounds[batch] >= threshold]
            self.scored += len(batch)
            batch_scores = self.vectors.take(batch, axis=0) @ query
            top_indices = np.concatenate(
                [top_indices, batch[batch_scores >= threshold]]
            )
            scores = np.concatenate([scores, batch_scores[batch_scores >= threshold]])
            order = np.lexsort((self.ids[top_indices], -scores))[:k]
            top_indices = top_indices[order]
            scores = scores[order]
            if len(top_indices) == k:
                threshold = scores[-1]
        return self.ids[top_indices], scores.astype(np.int64)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors).astype(np.float64)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_valid = "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    typed = vectors.selectExpr(
        "CAST(vec_id AS bigint)", "CAST(vector AS array<bigint>)"
    )
    return materialize(typed.filter(is_valid).distinct())


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, pivots: int
) -> pa.Table:
    if not len(queries) or not len(candidates):
        return _HITS_SCHEMA.empty_table()
    vectors = _to_matrix(
        pa.chunked_array(queries["vector"].chunks + candidates["vector"].chunks)
    )
    table = PivotTable(candidates["vec_id"].to_numpy(), vectors[len(queries) :], pivots)
    query_ids = queries["vec_id"].to_numpy()
    ids, scores = zip(
        *(table.search(query, k, qid) for qid, query in zip(query_ids, vectors))
    )
    hit_qids = np.repeat(query_ids, [len(hit_ids) for hit_ids in ids])
    return pa.table(
        [hit_qids, np.concatenate(ids), np.concatenate(scores)], schema=_HITS_SCHEMA
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    # Upper bound on every inner product and squared distance, including their partial sums.
    max_magnitude = 4 * np.square(matrix, dtype=np.float64).sum(axis=1).max()
    for dtype, limit in _MAX_EXACT_INTEGER.items():
        if max_magnitude < limit:
            return matrix.astype(dtype)
    raise ValueError(
        "A vector is too long for 64-bit scores; quantize with a smaller scale."
    )
