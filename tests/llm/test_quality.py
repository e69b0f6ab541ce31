import random

import numpy as np
import pytest

from ladinglab.llm import quality, queries
from ladinglab.llm.tables import read_labels
from tests.llm.corpus import (
    collect_by_id,
    documents,
    labels,
    make_edge_case_rows,
    ordered,
    prose,
    words,
)


def junk(chance: random.Random, n: int) -> str:
    # Synthetic text that is deliberately low quality.
    tokens = words(chance, n)
    return chance.choice(
        ["$$$ ".join(tokens), "!! ".join(tokens).upper(), f"{tokens[0]} " * n]
    )


def make_mixed_quality_rows(seed: int, n: int) -> list[tuple]:
    """Generate `(doc_id, text)` rows where every fourth text is low quality."""
    rng = random.Random(seed)
    return [
        (i, (prose if i % 4 else junk)(rng, rng.randint(20, 200))) for i in range(n)
    ]


@pytest.fixture(scope="module")
def ranker(spark):
    docs = documents(spark, make_mixed_quality_rows(0, 200) + make_edge_case_rows())
    labels_df = labels(
        spark, [(i, int(i % 4 > 0)) for i in range(200)] + [(9000, 1), (9004, None)]
    )
    return quality.fit_quality_ranker(
        docs, quality.preferences_from_labels(docs, labels_df)
    )


def test_removes_only_low_quality_documents(spark, ranker):
    docs = documents(spark, make_mixed_quality_rows(1, 80))
    filtered_df = quality.keep_high_quality(docs, ranker)
    assert ordered(filtered_df.collect()) == ordered(
        docs.where("doc_id % 4 > 0").collect()
    )
    assert quality.keep_high_quality(filtered_df, ranker).count() == 60
    assert quality.keep_high_quality(docs.where("doc_id % 4 = 0"), ranker).isEmpty()


@pytest.mark.parametrize("share", [0, 0.6])
def test_threshold_is_exact_quantile_and_includes_ties(spark, ranker, share):
    rows = make_mixed_quality_rows(2, 51) * 2
    result = quality.rank_quality(
        documents(spark, rows), ranker, reject_share=share
    ).toPandas()
    assert list(result.kept) == list(
        result.strength >= np.quantile(result.strength, share)
    )
    assert list(result.kept) == list(result.score >= quality.PASS_SCORE)
    assert result.sort_values("strength").score.is_monotonic_increasing


def test_learns_ranking_from_pairwise_preferences_without_labels(spark):
    rng = random.Random(3)

    def make_mixed_case_text(uppercase_ratio: float) -> str:
        return " ".join(
            w.upper() if rng.random() < uppercase_ratio else w for w in words(rng, 300)
        )

    docs = documents(spark, [(i, make_mixed_case_text(i % 5 / 5)) for i in range(105)])
    pairs = [(a, b) for a in range(100) for b in range(100) if a % 5 + 1 == b % 5]
    preferences = spark.createDataFrame(
        [*pairs, (None, 1), (777, 1)], "better long, worse long"
    )
    ranker = quality.fit_quality_ranker(docs, preferences)
    held_out = collect_by_id(quality.rank_quality(docs.where("doc_id >= 100"), ranker))
    assert sorted(held_out, key=lambda doc_id: -held_out[doc_id].strength) == [
        100,
        101,
        102,
        103,
        104,
    ]


def test_scores_all_edge_case_rows(spark, ranker):
    result = quality.rank_quality(
        documents(spark, make_edge_case_rows()), ranker
    ).collect()
    assert len(result) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in result
    )
    blank_rows = ordered(row for row in result if row.strength is None)
    assert blank_rows == [(doc_id, None, 0.0, False) for doc_id in range(9000, 9004)]
    assert quality.rank_quality(documents(spark, []), ranker).isEmpty()


def test_keeps_all_documents_without_preference_pairs(spark):
    docs = documents(spark, make_mixed_quality_rows(4, 8))
    pairs = quality.preferences_from_labels(docs, labels(spark, [(1, 1)]))
    assert (
        quality.keep_high_quality(docs, quality.fit_quality_ranker(docs, pairs)).count()
        == 8
    )


def test_predicts_held_out_labels(spark, medium_dir):
    result = queries.quality_scores(spark, medium_dir)
    assert result.where("predicted != int(score >= 0.3)").isEmpty()
    held_out_df = result.where("held_out").join(
        read_labels(spark, medium_dir, "quality"), "doc_id"
    )
    pass_rate_by_label = dict(held_out_df.groupBy("label").avg("predicted").collect())
    assert pass_rate_by_label[1] >= 0.95 and pass_rate_by_label[0] <= 0.1
