import random

import numpy as np
import pytest

from ladinglab.llm import queries, toxicity
from ladinglab.llm.arrays import Ragged
from ladinglab.llm.tables import read_labels
from tests.llm.corpus import (
    collect_by_id,
    documents,
    labels,
    make_edge_case_rows,
    ordered,
    prose,
)

# Synthetic insults, indexed by severity grade.
INSULTS = ["", "blorf", "grumblewick", "zzyxt"]


def make_graded_text(rng: random.Random, grade: int, filler_length: int = 30) -> str:
    return f"{prose(rng, filler_length)} {INSULTS[grade]}! {prose(rng, filler_length)}"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    docs_df = documents(
        spark,
        [(n, make_graded_text(rng, n % 4)) for n in range(240)] + make_edge_case_rows(),
    )
    labels_df = labels(
        spark, [(n, n % 4) for n in range(240)] + [(9000, 3), (9004, None)]
    )
    return toxicity.fit_severity_model(docs_df, labels_df)


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([0.0, 1.0, 2.5])
    thresholds = np.array([0.5, 2.0, 3.0])
    feature_mask = rng.random((20_000, 3)) < 0.4
    ranks = np.searchsorted(
        thresholds, feature_mask @ weights + rng.logistic(size=len(feature_mask))
    )
    feature_indices = Ragged.from_owners(*np.nonzero(feature_mask), len(feature_mask))
    fitted = toxicity.fit_cumulative_link(feature_indices, ranks, 3, penalty=0.1)
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.1)


def test_grades_unseen_texts_regardless_of_length(spark, model):
    rng = random.Random(1)
    docs_df = documents(
        spark,
        [(n, make_graded_text(rng, n % 4, 10 ** (1 + n // 4))) for n in range(16)],
    )
    for doc_id, row in collect_by_id(toxicity.grade_toxicity(docs_df, model)).items():
        assert row.grade == doc_id % 4 == round(row.severity)
        assert row.severity == pytest.approx(np.dot(row.probabilities, range(4)))
        assert (
            sum(row.probabilities) == pytest.approx(1) and min(row.probabilities) >= 0
        )
    non_toxic_df = toxicity.drop_toxic(docs_df, model)
    assert ordered(non_toxic_df.collect()) == ordered(
        docs_df.filter("doc_id % 4 = 0").collect()
    )


def test_detects_variants_of_toxic_stem(spark, model):
    docs_df = documents(spark, [(1, "Kalo mi, you-GRUMBLEWICKS!")])
    assert toxicity.grade_toxicity(docs_df, model).first().grade > 0


def test_learns_word_that_is_toxic_only_when_repeated(spark):
    rng = random.Random(2)
    rows = [(n, prose(rng, 30) + " zug" * (n % 3)) for n in range(330)]
    labels_df = labels(spark, [(n, n % 3 // 2) for n in range(300)])
    model = toxicity.fit_severity_model(documents(spark, rows), labels_df)
    predictions = collect_by_id(
        toxicity.grade_toxicity(documents(spark, rows[300:]), model)
    )
    assert [predictions[n].grade for n in range(300, 330)] == [0, 0, 1] * 10


def test_edge_case_rows_are_graded_non_toxic(spark, model):
    predictions = toxicity.grade_toxicity(
        documents(spark, make_edge_case_rows()), model
    ).collect()
    assert [(row.doc_id, row.grade) for row in predictions] == [
        (n, 0) for n, _ in make_edge_case_rows()
    ]
    assert predictions[0].severity == min(row.severity for row in predictions)
    assert (
        toxicity.grade_toxicity(documents(spark, [(1, None)]), model).first().grade == 0
    )
    assert toxicity.grade_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("known, expected", [([], 0), ([(1, 2)], 2)])
def test_predicts_constant_grade_with_fewer_than_two_classes(spark, known, expected):
    docs_df = documents(spark, [(1, "kalo mi")])
    model = toxicity.fit_severity_model(docs_df, labels(spark, known))
    assert tuple(toxicity.grade_toxicity(docs_df, model).first()) == (
        1,
        expected,
        expected,
        [1.0],
    )


def test_predicts_held_out_labels(spark, large_dir):
    held_out_df = queries.toxicity_severity(spark, large_dir).filter("held_out")
    labeled_df = held_out_df.join(read_labels(spark, large_dir, "toxic"), "doc_id")
    avg_grade_by_label = dict(labeled_df.groupBy("label").avg("grade").collect())
    assert avg_grade_by_label[1] >= 0.85 and avg_grade_by_label[0] <= 0.02
