"""Shared classifier training utilities: bounded, deterministic sampling and an L-BFGS optimizer."""

import math
from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladinglab.llm.columns import TEXT
from ladinglab.operators.ranking import first_per_group, top_per_group
from ladinglab.sources.scratch import materialize

# Sampled ids are broadcast, so larger samples are rejected.
MAX_SAMPLE_ROWS = 2_000_000

_STRIPE_ROWS = 20
_LBFGS_HISTORY_SIZE = 10


def sample_labels(docs: DataFrame, labels: DataFrame, rows_per_label: int) -> DataFrame:
    """Sample at most `rows_per_label` rows of `(doc_id, label)` per label by hashing `doc_id`.

    Null labels and ids missing from `docs` are ignored. Each label's rows are hashed into buckets
    that are limited before the shuffle, so even the most frequent label does not cause skew.
    """
    n_buckets = math.ceil(rows_per_label / _STRIPE_ROWS)
    bucketed = (
        labels.filter("label IS NOT NULL")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .selectExpr("doc_id", "label", f"pmod(hash(doc_id), {n_buckets}) AS stripe")
    )
    sort_keys = ["xxhash64(doc_id)"]
    sample = top_per_group(
        bucketed, ["stripe", "label"], sort_keys, rows_per_label // n_buckets
    )
    return materialize(sample.select("doc_id", "label"))


def join_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Join a materialized `sample` to its full, non-empty texts, deduplicating on `doc_id`."""
    if sample.count() > MAX_SAMPLE_ROWS:
        raise ValueError(
            f"A training sample may hold at most {MAX_SAMPLE_ROWS:,} rows."
        )
    texts = docs.selectExpr("doc_id", f"{TEXT} AS text").filter("text != ''")
    joined = texts.join(F.broadcast(sample), "doc_id")
    return first_per_group(
        joined, ["doc_id"], [f"xxhash64({', '.join(joined.columns)})"]
    )


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -x))


@np.errstate(all="ignore")
def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    start: np.ndarray,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimize a smooth, non-negative loss with L-BFGS. `objective` returns `(loss, gradient)`.

    Stops when the relative improvement over the last ten steps falls below `tolerance`, or the
    line search cannot reduce the loss. The line search also backtracks if the loss overflows.
    """
    params = start
    loss, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    losses = deque([math.inf], maxlen=_LBFGS_HISTORY_SIZE)
    while gradient.any() and losses[0] - loss > tolerance * max(loss, 1):
        step = -_lbfgs_direction(gradient, history)
        while not (trial := objective(params + step))[0] <= loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
            if not np.abs(step).max() > 1e-12:
                return params
        grad_diff = trial[1] - gradient
        if step @ grad_diff > 1e-12:
            history.append((step, grad_diff))
        losses.append(loss)
        params, (loss, gradient) = params + step, trial
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / np.abs(gradient).max()
    direction = gradient.copy()
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
