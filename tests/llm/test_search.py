import numpy as np
import pytest

from ladinglab.llm import queries
from ladinglab.llm.search import PivotTable, quantize, top_k
from tests.compare import assert_matches_sql


def make_embeddings_df(spark, rows):
    df = spark.createDataFrame(list(rows), "vec_id long, vector array<long>")
    return df.selectExpr("*", "'extra' AS score", "'extra' AS rank", "'extra' AS x")


def brute_force_top_k(vectors: dict, query_ids, k: int) -> list[tuple]:
    hits = []
    for query_id in query_ids:
        ranked = sorted(
            (-int(v @ vectors[query_id]), vec_id)
            for vec_id, v in vectors.items()
            if vec_id != query_id
        )
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return hits


@pytest.mark.parametrize("blocks", [{}, {"block_candidates": 40, "block_queries": 7}])
def test_ties_and_duplicate_vectors_match_brute_force(spark, blocks):
    points = np.random.default_rng(0).integers(-3, 4, (300, 5))
    points[::3] = points[0]
    vectors = {n - 100: point for n, point in enumerate(points)}
    df = make_embeddings_df(
        spark, ((vec_id, point.tolist()) for vec_id, point in vectors.items())
    )
    result = top_k(df.filter("vec_id % 10 = 0"), df, 6, pivots=8, **blocks)
    assert sorted(map(tuple, result.collect())) == brute_force_top_k(
        vectors, range(-100, 200, 10), 6
    )


@pytest.mark.parametrize("size", [10**3, 10**6, 5 * 10**8])
def test_ranks_close_scores_without_precision_loss(spark, size):
    vectors = dict(
        enumerate(size + np.random.default_rng(size).integers(-3, 4, (60, 3)))
    )
    df = make_embeddings_df(
        spark, ((vec_id, point.tolist()) for vec_id, point in vectors.items())
    )
    result = top_k(df.filter("vec_id < 9"), df, 3)
    assert sorted(map(tuple, result.collect())) == brute_force_top_k(
        vectors, range(9), 3
    )


def test_pivots_prune_most_dot_products_for_clustered_vectors():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-500, 500, (40, 16))
    points = centroids[rng.integers(40, size=4000)] + rng.integers(-9, 9, (4000, 16))
    index = PivotTable(np.arange(4000), points, n_pivots=32)
    for query_id in range(20):
        assert (index.caps(points[query_id]) >= points @ points[query_id]).all()
        expected = brute_force_top_k(dict(enumerate(points)), [query_id], 5)
        assert list(zip(*index.search(points[query_id], 5, query_id))) == [
            row[2:] for row in expected
        ]
    assert index.scored < 0.2 * 20 * len(points)


def test_handles_edge_case_vectors(spark):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, None),
        (5, [1, None]),
        (None, [9, 9]),
    ]
    df = make_embeddings_df(spark, rows)
    result = top_k(df.filter("vec_id IN (1, 4, 5)"), df, 20)
    assert sorted(map(tuple, result.collect())) == [(1, 1, 2, 3), (1, 2, 3, 0)]
    assert top_k(df, df.limit(0), 3).isEmpty() and top_k(df.limit(0), df, 3).isEmpty()


def test_raises_when_scores_could_overflow(spark):
    df = make_embeddings_df(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(Exception, match="smaller scale"):
        top_k(df, df, 1)


def test_quantize_floors_values_and_drops_null_or_non_finite_vectors(spark):
    rows = [
        (1, [0.51, -0.01]),
        (2, [float("nan")]),
        (3, [float("-inf")]),
        (4, [None]),
        (5, None),
    ]
    embeddings = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert dict(quantize(embeddings, 64).collect()) == {1: [32, -1]}


def test_sample_nearest_neighbours_match_reference_sql(spark, medium_dir):
    result = queries.nearest_embeddings(spark, medium_dir)
    assert_matches_sql(result, queries.NEAREST_EMBEDDINGS_SQL, medium_dir)
