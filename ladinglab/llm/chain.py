"""The forward-backward algorithm for a linear-chain conditional random field (CRF)."""

from typing import NamedTuple

import numpy as np

from ladinglab.llm.arrays import prefix_sums


class Posterior(NamedTuple):
    """CRF posterior statistics for a batch of sequences."""

    marginals: np.ndarray
    """The marginal probability of each label at each position."""

    transitions: np.ndarray
    """The expected transition count for each pair of labels."""

    log_partition: float
    """The log partition function, summed over all sequences."""


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> Posterior:
    """Run exact inference on the log-potential sequences `emissions[offsets[i]:offsets[i + 1]]`.

    All sequences are processed together. They are packed in time-major order, longest first, so
    the active sequences at each time step occupy a contiguous range of rows.
    """
    lengths = np.diff(offsets)
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = prefix_sums(batch_sizes)
    time_steps = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    batch_indices = np.arange(len(time_steps)) - step_offsets[time_steps]
    positions = offsets[np.argsort(-lengths, kind="stable")][batch_indices] + time_steps

    max_emissions = emissions.max(axis=1, keepdims=True)
    exp_emissions = np.exp(emissions - max_emissions)[positions]
    exp_transitions = np.exp(transitions)
    ones = np.ones((len(exp_transitions), 1))
    starts = step_offsets.tolist()
    counts = batch_sizes.tolist()
    step_slices = [slice(start, start + count) for start, count in zip(starts, counts)]
    prev_slices = [None] + [
        slice(start, start + count) for start, count in zip(starts, counts[1:])
    ]

    forward = exp_emissions.copy()
    scales = np.empty((len(exp_emissions), 1))
    for rows, prev_rows in zip(step_slices, prev_slices):
        current = forward[rows]
        if prev_rows:
            current *= forward[prev_rows] @ exp_transitions
        current /= np.matmul(current, ones, out=scales[rows])

    exp_emissions /= scales
    backward = np.ones_like(exp_emissions)
    pair_weights = np.zeros_like(exp_transitions)
    for rows, prev_rows in zip(step_slices[:0:-1], prev_slices[:0:-1]):
        weighted_backward = exp_emissions[rows] * backward[rows]
        pair_weights += forward[prev_rows].T @ weighted_backward
        np.matmul(weighted_backward, exp_transitions.T, out=backward[prev_rows])

    marginals = np.empty_like(exp_emissions)
    marginals[positions] = forward * backward
    return Posterior(
        marginals,
        pair_weights * exp_transitions,
        float(np.log(scales).sum() + max_emissions.sum()),
    )
