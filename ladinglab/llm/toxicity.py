"""Toxicity severity scoring with cumulative-link ordinal regression.

A text's latent score is the sum of the weights of the words and word stems it contains. Its grade
exceeds the k-th grade with probability `sigmoid(score - threshold[k])`, so all ordered thresholds
share one set of weights. A repeat occurrence is a separate feature, so a stem shared with benign
words can have no weight on its first occurrence and still count when repeated. Weights are sparse
and non-negative, so a toxic term contributes the same regardless of text length, and adding benign
text cannot lower the score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladinglab.functions.expressions import named_columns
from ladinglab.llm.arrays import Ragged, Words, prefix_sums
from ladinglab.llm.columns import (
    compute_struct_column,
    slice_batches,
    map_batches,
    map_documents,
)
from ladinglab.llm.training import minimize, sample_labels, sigmoid, join_texts
from ladinglab.operators.ranking import first_per_group
from ladinglab.sources.scratch import materialize, releasing_steps

_STEM_LENGTHS = (4, 5, 6, 7, 8)
# Minimum z-score for a candidate term: texts containing it must exceed the lowest grade more often
# than expected by chance. The pseudo-count keeps rare terms from qualifying through noise.
_MIN_EVIDENCE = 3
_PSEUDO_COUNT = 5
_SCHEMA = "severity double, grade int, probabilities array<double>"


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal regression model with weighted `terms` and thresholds between `grades`.

    A term is a stem, or a whole word followed by `$`. A `+` suffix on either requires at least two
    occurrences.
    """

    terms: pa.Array
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def grade(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the expected grade, median grade and per-grade probabilities for each text."""
        _, matches = _find_terms(texts, self.terms)
        scores = np.bincount(matches.owners, self.weights[matches.values], len(texts))
        exceedance_probs = sigmoid(scores[:, None] - self.thresholds)
        probabilities = np.diff(1 - exceedance_probs, prepend=0, append=1)
        median = self.grades[(exceedance_probs >= 0.5).sum(axis=1)]
        return (
            probabilities @ self.grades,
            median,
            Ragged.from_rows(probabilities).to_lists(),
        )


@releasing_steps()
def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_grade: int = 10_000,
    max_terms: int = 20_000,
    max_occurrences: int = 1_000_000,
    penalty: float = 0.5,
) -> SeverityModel:
    """Fit a severity model on `docs`, using the integer grades in `labels (doc_id, label)`.

    Samples at most `rows_per_grade` deduplicated, untruncated texts per grade. Terms are counted
    in Spark, and those most associated with an above-minimum grade are selected: at most
    `max_terms`, with at most `max_occurrences` in total, which bounds the data collected to the
    driver. `penalty` is the L1 regularization strength. Null labels and empty texts are ignored.
    With fewer than two grades, the model always predicts the only grade, or 0 if there is none.
    """
    texts = join_texts(sample_labels(docs, labels, rows_per_grade), docs)
    hashed = texts.selectExpr(
        "doc_id", "text", "int(label) AS label", "xxhash64(text) AS copy"
    )
    sample = materialize(
        first_per_group(hashed, ["copy", "label"], ["doc_id"]).drop("copy")
    )
    terms = _select_informative_terms(sample, max_terms, max_occurrences)

    terms_col = compute_struct_column(
        sample, partial(_term_lists, terms), "terms array<int>"
    )["terms"]
    rows = (
        sample.select("doc_id", "label", terms_col.alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    grades, ranks = np.unique(rows["label"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return SeverityModel(
            terms[:0], np.zeros(0), np.append(grades, 0)[:1], np.zeros(0)
        )

    term_ids = rows["terms"].combine_chunks()
    features = Ragged(
        term_ids.flatten().to_numpy(), prefix_sums(term_ids.value_lengths().to_numpy())
    )
    weights, thresholds = fit_cumulative_link(features, ranks, len(terms), penalty)
    is_active = weights > 1e-3
    return SeverityModel(
        terms.filter(is_active), weights[is_active], grades, thresholds
    )


def grade_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Return `doc_id`, `severity`, `grade` and `probabilities` for each row of `docs`.

    `severity` is the expected grade, `grade` is the median grade, and `probabilities` is aligned
    with `model.grades`. A null or empty text gets the lowest possible severity. Duplicate rows and
    rows with null ids are scored normally.
    """
    return map_documents(docs, model.grade, _SCHEMA)


def drop_toxic(
    docs: DataFrame, model: SeverityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter `docs` to rows with expected severity below `threshold`, without a shuffle."""
    return docs.filter(
        compute_struct_column(docs, model.grade, _SCHEMA)["severity"] < threshold
    )


def fit_cumulative_link(
    features: Ragged, ranks: np.ndarray, n_terms: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds from each row's term indices and zero-based grade rank.

    Weights are parameterized as squares and threshold gaps as exponentials. This keeps the weights
    non-negative and the thresholds ordered, and makes the penalized loss smooth.
    """
    row_ids = features.owners
    term_ids = features.values.astype(np.int64)
    n_thresholds = ranks.max()

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sqrt_weights, first_threshold, log_gaps = np.split(
            params, [n_terms, n_terms + 1]
        )
        return sqrt_weights**2, np.cumsum(np.append(first_threshold, np.exp(log_gaps)))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_params(params)
        scores = np.bincount(row_ids, weights[term_ids], len(features))
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        low = cutpoints[ranks] - scores
        high = cutpoints[ranks + 1] - scores
        # Factor sigmoid(high) - sigmoid(low) to avoid cancellation far from the thresholds.
        gap_factor = -np.expm1(low - high)
        loss = (
            np.logaddexp(0, low) + np.logaddexp(0, -high) - np.log(gap_factor)
        ).sum()
        d_low = sigmoid(low) + (1 / gap_factor - 1)
        d_high = -sigmoid(-high) - (1 / gap_factor - 1)

        d_weights = penalty - np.bincount(term_ids, (d_low + d_high)[row_ids], n_terms)
        d_thresholds = np.bincount(ranks, d_low)[1:] + np.bincount(ranks, d_high)[:-1]
        d_log_gaps = np.cumsum(d_thresholds[::-1])[::-1] * np.append(
            1, np.diff(thresholds)
        )
        return loss + penalty * weights.sum(), np.append(
            2 * params[:n_terms] * d_weights, d_log_gaps
        )

    return unpack_params(
        minimize(objective, np.append(np.full(n_terms, 0.1), np.zeros(n_thresholds)))
    )


def _find_terms(
    texts: pa.Array, terms: pa.Array | None = None
) -> tuple[pa.Array, Ragged]:
    """Return `terms` (extracted from `texts` if omitted) and each text's distinct term indices."""
    words = Words.of_letters(texts)
    full_words = pc.binary_join_element_wise(
        words.vocabulary.cast(pa.string()), "$", ""
    )
    stems = (pc.utf8_slice_codeunits(full_words, 0, length) for length in _STEM_LENGTHS)
    forms = pa.concat_arrays([full_words, *stems])
    base_terms = (forms if terms is None else pc.utf8_rtrim(terms, "+")).unique()
    base_ids = (
        _lookup_indices(forms, base_terms)
        .reshape(len(_STEM_LENGTHS) + 1, len(full_words))
        .T
    )
    # The longer stems of a short word equal the word itself; mask them to avoid double counting.
    mask = base_ids >= 0
    mask[:, 1:] &= base_ids[:, 1:] != base_ids[:, :1]
    matches = words.codes.substitute(
        Ragged(base_ids[mask], prefix_sums(mask.sum(axis=1)))
    )

    unique_keys, counts = np.unique(
        matches.owners << 32 | matches.values, return_counts=True
    )
    keys = np.append(unique_keys, unique_keys[counts > 1] + len(base_terms))
    all_terms = pa.concat_arrays(
        [base_terms, pc.binary_join_element_wise(base_terms, "+", "")]
    )
    terms = all_terms if terms is None else terms
    term_ids = _lookup_indices(all_terms, terms)[keys & 0xFFFFFFFF]
    return terms, Ragged.from_owners(
        keys[term_ids >= 0] >> 32, term_ids[term_ids >= 0], len(texts)
    )


def _lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()


def _term_lists(terms: pa.Array, texts: pa.Array) -> tuple[pa.Array]:
    return (_find_terms(texts, terms)[1].to_lists(),)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        terms, matches = _find_terms(batch["text"])
        is_above_min_grade = batch["raised"].to_numpy()[matches.owners] == 1
        yield pa.record_batch(
            {
                "term": terms,
                "texts": np.bincount(matches.values, minlength=len(terms)),
                "raised": np.bincount(
                    matches.values[is_above_min_grade], minlength=len(terms)
                ),
            }
        )


def _select_informative_terms(
    sample: DataFrame, max_terms: int, max_occurrences: int
) -> pa.Array:
    grade_counts = dict(sample.groupBy("label").count().collect())
    if len(grade_counts) < 2:
        return pa.array([], pa.string())
    min_grade = min(grade_counts)
    n_rows = sum(grade_counts.values())
    base_rate = F.lit(1 - grade_counts[min_grade] / n_rows)
    doc_freq = F.col("texts")
    variance = (
        base_rate
        * (1 - base_rate)
        * (doc_freq + _PSEUDO_COUNT)
        * (1 - doc_freq / n_rows)
    )
    binarized = sample.selectExpr("text", f"int(label > {min_grade}) AS raised")
    top_terms = (
        map_batches(binarized, _count_terms, "term string, texts bigint, raised bigint")
        .groupBy("term")
        .agg(*named_columns(texts="sum(texts)", raised="sum(raised)"))
        .withColumn(
            "evidence",
            F.try_divide(F.col("raised") - doc_freq * base_rate, F.sqrt(variance)),
        )
        .filter(f"texts > 1 AND evidence >= {_MIN_EVIDENCE}")
        .orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
        .toArrow()
    )
    within_limit = np.cumsum(top_terms["texts"].to_numpy()) <= max_occurrences
    return top_terms["term"].combine_chunks().cast(pa.string()).filter(within_limit)
