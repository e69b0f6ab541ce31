"""Document quality scoring with a Bradley-Terry model trained on pairwise preferences.

A text's *strength* is a weighted sum of its surface features, and one text is preferred to another
with probability `sigmoid(difference of strengths)`. Strengths are only meaningful as a ranking, so
the filtering threshold is a quantile of the strengths in the corpus.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladinglab.llm.arrays import Ragged, Words, distinct, mix64
from ladinglab.llm.columns import compute_struct_column, map_documents
from ladinglab.llm.training import minimize, sample_labels, sigmoid, join_texts
from ladinglab.operators.quantiles import exact_quantiles
from ladinglab.sources.scratch import materialize, materialized, releasing_steps

# The score of a document whose strength equals the threshold.
PASS_SCORE = 0.3

# Word shape patterns: lowercase, capitalized, uppercase, sentence-final, clause-final, no letters,
# contains a digit, contains consecutive punctuation or symbols.
_WORD_SHAPES = (
    r"^\p{Ll}+$",
    r"^\p{Lu}\p{Ll}",
    r"^\p{Lu}{2}",
    r"\pL[.!?]$",
    r"\pL[,;:]$",
    r"^\PL+$",
    r"\pN",
    r"[\pP\pS]{2}",
)

# Every metric is in [0, 1], and its effect is piecewise linear with these knots.
_KNOTS = np.array([0, 0.02, 0.05, 0.1, 0.2, 0.4, 0.6, 0.8, 1])
_STRENGTH_SCHEMA = "strength double"


@dataclass(frozen=True)
class QualityRanker:
    """Feature weights and the baseline strength (`borderline`) that gives a 50% win rate."""

    weights: np.ndarray
    borderline: float

    def strengths(self, texts: pa.Array) -> tuple[pa.Array]:
        """Return strengths relative to the baseline, to four decimals; null for blank texts."""
        metrics = _compute_text_metrics(texts)
        strengths = (_build_features(metrics) * self.weights).sum(
            axis=1
        ) - self.borderline
        return (pa.array(strengths.round(4), mask=~metrics.any(axis=1)),)


@materialized
def preferences_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 10_000,
    pairs_per_row: int = 8,
) -> DataFrame:
    """Sample random `(better, worse)` pairs of a document labelled 1 and one labelled 0.

    Uses at most `rows_per_label` rows per label from `labels (doc_id, label)`, each appearing in
    at least `pairs_per_row` pairs on average. Returns no pairs unless both labels are present.
    """
    indexed_labels = sample_labels(docs, labels, rows_per_label).selectExpr(
        "*", "row_number() OVER (PARTITION BY label ORDER BY doc_id) - 1 AS number"
    )
    counts = dict(
        indexed_labels.filter("label IN (0, 1)").groupBy("label").count().collect()
    )
    pairs = docs.sparkSession.range(
        pairs_per_row * max(counts.values()) if len(counts) > 1 else 0
    )
    for side, label in {"better": 1, "worse": 0}.items():
        sampled_index = F.expr(f"pmod(xxhash64(id, {label}), {counts.get(label, 1)})")
        ids = indexed_labels.filter(f"label = {label}").selectExpr(
            "number", f"doc_id AS {side}"
        )
        pairs = pairs.withColumn("number", sampled_index).join(ids, "number")
    return pairs.select("better", "worse")


@releasing_steps()
def fit_quality_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 80_000,
    penalty: float = 1.0,
) -> QualityRanker:
    """Fit a ranker with logistic loss on `preferences`, `(better, worse)` pairs of ids in `docs`.

    Samples at most `max_pairs` pairs by hash. `penalty` is the L2 regularization coefficient. Pairs
    with an unknown id or an empty text are ignored; if none remain, all texts rank equally.
    """
    non_null_pairs = preferences.select("better", "worse").dropna()
    pairs = materialize(
        non_null_pairs.orderBy(F.xxhash64("better", "worse")).limit(max_pairs)
    )
    ids = materialize(
        pairs.selectExpr("explode(array(better, worse)) AS doc_id").distinct()
    )
    metrics = map_documents(
        join_texts(ids, docs), _compute_metric_lists, "measures array<double>"
    )
    sample = metrics.toArrow().sort_by("doc_id")
    sorted_pairs = pairs.toArrow().sort_by(
        [("better", "ascending"), ("worse", "ascending")]
    )
    indices = {
        side: pc.index_in(sorted_pairs[side], sample["doc_id"])
        for side in pairs.columns
    }
    better, worse = (side.to_numpy() for side in pa.table(indices).drop_null().columns)
    if not len(better):
        return QualityRanker(np.zeros(1), 0.0)

    features = _build_features(
        pc.list_flatten(sample["measures"]).to_numpy().reshape(len(sample), -1)
    )
    weights = _fit_bradley_terry(features, better, worse, penalty)
    wins, losses = (
        np.bincount(side, minlength=len(sample)) for side in (better, worse)
    )
    compared = wins + losses > 0
    win_rates = wins[compared] / (wins + losses)[compared]
    return QualityRanker(
        weights, _fit_baseline_strength(features[compared] @ weights, win_rates)
    )


def rank_quality(
    docs: DataFrame, ranker: QualityRanker, reject_share: float | None = None
) -> DataFrame:
    """Score each row of `docs`, returning `doc_id`, `strength`, `score` and `kept`.

    The threshold is the exact `reject_share` quantile of all strengths; documents at or above it
    are kept. `reject_share` defaults to the fraction of the corpus below the baseline strength, so
    nothing is rejected from a clean corpus. `score` increases from 0 to 1 with strength and equals
    `PASS_SCORE` at the threshold. A null or blank text has a null strength, scores 0 and is not
    kept. Duplicate rows and null ids are treated like any other row.
    """
    strengths = materialize(map_documents(docs, ranker.strengths, _STRENGTH_SCHEMA))
    shortfall = _quantile_threshold(strengths, reject_share) - F.col("strength")
    score = PASS_SCORE / (PASS_SCORE + (1 - PASS_SCORE) * F.exp(shortfall))
    scored = strengths.withColumn("score", F.coalesce(score, F.lit(0.0)))
    return scored.withColumn("kept", F.col("score") >= PASS_SCORE)


def keep_high_quality(
    docs: DataFrame, ranker: QualityRanker, reject_share: float | None = None
) -> DataFrame:
    """Filter `docs` to the rows `rank_quality` keeps. Texts are scored twice but never shuffled."""
    with releasing_steps():
        strengths = materialize(map_documents(docs, ranker.strengths, _STRENGTH_SCHEMA))
        threshold = _quantile_threshold(strengths, reject_share)
    return docs.filter(
        compute_struct_column(docs, ranker.strengths, _STRENGTH_SCHEMA)["strength"]
        >= threshold
    )


def _quantile_threshold(strengths: DataFrame, quantile: float | None) -> float:
    if quantile is None:
        quantile = strengths.selectExpr("avg(int(strength < 0))").first()[0] or 0.0
    if not 0 <= quantile <= 1:
        raise ValueError("The share to reject must lie between 0 and 1.")
    values = strengths.selectExpr("0 AS corpus", "strength AS value")
    row = exact_quantiles(
        values, "corpus", {"cut": round(quantile, 15)}, F.broadcast
    ).first()
    return float(row["cut"]) if row and quantile < 1 else math.inf


def _compute_text_metrics(texts: pa.Array) -> np.ndarray:
    """Compute word shape, repetition and length metrics in [0, 1], one row per text."""
    words = Words.between_spaces(texts)
    lines = Words.from_lists(pc.split_pattern(texts, "\n")).codes
    codes = words.codes.values
    row_ids = words.codes.owners
    n_words = words.codes.lengths
    divisor = np.maximum(n_words, 1)

    def mean_per_text(per_word: pa.Array) -> np.ndarray:
        values = per_word.to_numpy(zero_copy_only=False)
        return np.bincount(row_ids, values[codes], len(texts)) / divisor

    prev_codes = np.where(np.diff(row_ids, prepend=-1) == 0, np.roll(codes, 1) + 1, 0)
    bigrams = pa.array(
        mix64((prev_codes << 32 | codes).astype(np.uint64))
    ).dictionary_encode()
    metrics = [
        *(
            mean_per_text(pc.match_substring_regex(words.vocabulary, shape))
            for shape in _WORD_SHAPES
        ),
        _repetition_ratio(words.codes),
        _repetition_ratio(Ragged(bigrams.indices.to_numpy(), words.codes.offsets)),
        _repetition_ratio(lines),
        mean_per_text(pc.utf8_length(words.vocabulary)) / 16,
        lines.lengths / divisor,
        np.log1p(n_words) / 10,
    ]
    return np.clip(np.column_stack(metrics), 0, 1) * (n_words > 0)[:, None]


def _repetition_ratio(codes: Ragged) -> np.ndarray:
    n_unique = np.bincount(
        distinct(codes.owners << 32 | codes.values) >> 32, minlength=len(codes)
    )
    return (codes.lengths - n_unique) / np.maximum(codes.lengths, 1)


def _compute_metric_lists(texts: pa.Array) -> tuple[pa.Array]:
    return (Ragged.from_rows(_compute_text_metrics(texts)).to_lists(),)


def _build_features(metrics: np.ndarray) -> np.ndarray:
    ramps = (metrics[:, :, None] - _KNOTS[:-1]) / np.diff(_KNOTS)
    return np.clip(ramps, 0, 1).reshape(len(metrics), -1)


def _fit_bradley_terry(
    features: np.ndarray, better: np.ndarray, worse: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a logistic regression on `features[better] - features[worse]` without building it."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        strengths = features @ weights
        margins = strengths[better] - strengths[worse]
        errors = sigmoid(-margins)
        worse_err, better_err = (
            np.bincount(side, errors, len(features)) for side in (worse, better)
        )
        loss = np.logaddexp(0, -margins).sum() + penalty / 2 * weights @ weights
        return loss, (worse_err - better_err) @ features + penalty * weights

    return minimize(objective, np.zeros(features.shape[1]))


def _fit_baseline_strength(strengths: np.ndarray, win_rates: np.ndarray) -> float:
    """Fit the baseline for which `sigmoid(strength - baseline)` best predicts the win rates."""

    def objective(baseline: np.ndarray) -> tuple[float, np.ndarray]:
        margins = strengths - baseline
        loss = (np.logaddexp(0, margins) - win_rates * margins).sum()
        return loss, (win_rates - sigmoid(margins)).sum(keepdims=True)

    return float(minimize(objective, np.zeros(1))[0])
