import itertools
import random

import numpy as np
import pytest

from ladinglab.llm import queries
from ladinglab.llm.chain import forward_backward
from ladinglab.llm.language import fit_language_field, identify_languages
from ladinglab.llm.tables import read_table
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    documents,
    labels,
    make_edge_case_rows,
    prose,
    words,
)


@pytest.fixture(scope="module")
def field(spark):
    rng = random.Random(0)
    doc_languages = list(enumerate(list(SYLLABLES) * 20))
    docs = documents(
        spark,
        [(doc_id, prose(rng, 80, lang)) for doc_id, lang in doc_languages]
        + make_edge_case_rows(),
    )
    labels_df = labels(
        spark, [*doc_languages, (9000, "north"), (9006, None), (None, "east")], "string"
    )
    return fit_language_field(docs, labels_df)


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 2, 2, 7, 8, 12])
    emissions = rng.normal(size=(12, 3)) * 3
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((12, 3))
    transition_counts = np.zeros((3, 3))
    log_partition = 0
    for start, end in itertools.pairwise(offsets):
        positions = np.arange(start, end)
        paths = [
            np.array(p, int) for p in itertools.product(range(3), repeat=end - start)
        ]
        weights = np.exp(
            [
                emissions[positions, p].sum() + transitions[p[:-1], p[1:]].sum()
                for p in paths
            ]
        )
        log_partition += np.log(weights.sum())
        for path, probability in zip(paths, weights / weights.sum(), strict=True):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)

    posterior = forward_backward(emissions, transitions, offsets)
    assert posterior.marginals == pytest.approx(marginals)
    assert posterior.transitions == pytest.approx(transition_counts)
    assert posterior.log_partition == pytest.approx(log_partition)


def test_detects_language_switch_at_exact_word_offset(spark, field):
    rng = random.Random(1)
    mixed_words = (
        words(rng, 30, "south") + words(rng, 12, "east") + words(rng, 18, "north")
    )
    row = identify_languages(
        documents(spark, [(1, " ".join(mixed_words))]), field
    ).first()
    assert (row.lang_pred, row.score) == ("south", pytest.approx(0.5, abs=0.02))
    assert list(map(tuple, row.spans)) == [
        ("south", 0, 30),
        ("east", 30, 12),
        ("north", 42, 18),
    ]


def test_learned_transitions_label_unknown_word_from_context(spark, field):
    rows = [(1, "kalo mistope xx nuri vakka"), (2, "défa guilha xx quézé çãofa")]
    predictions = collect_by_id(identify_languages(documents(spark, rows), field))
    assert [tuple(span) for doc_id in (1, 2) for span in predictions[doc_id].spans] == [
        ("north", 0, 5),
        ("south", 0, 5),
    ]


def test_labels_all_edge_case_rows(spark, field):
    rows = make_edge_case_rows()
    predictions = identify_languages(documents(spark, rows), field).collect()
    assert [row.doc_id for row in predictions] == [doc_id for doc_id, _ in rows]
    for (_, text), row in zip(rows, predictions, strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert (row.lang_pred != "und") == has_letter == (
            row.score > 0
        ) and row.score <= 1
    assert predictions[-3].lang_pred == "north"
    assert identify_languages(documents(spark, []), field).isEmpty()
    assert identify_languages(documents(spark, [(1, None)]), field).first().spans == []


@pytest.mark.parametrize("known, expected", [([], "und"), ([(1, "north")], "north")])
def test_trains_with_fewer_than_two_languages(spark, known, expected):
    docs = documents(spark, [(1, "kalo mi")])
    model = fit_language_field(docs, labels(spark, known, "string"))
    assert identify_languages(docs, model).first().lang_pred == expected


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    predictions = queries.document_languages(spark, medium_dir)
    held_out_df = predictions.filter("held_out").join(
        read_table(spark, medium_dir, "documents"), "doc_id"
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.97
