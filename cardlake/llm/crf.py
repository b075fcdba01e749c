"""A linear-chain conditional random field (CRF), vectorized over batches of sequences."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from cardlake.llm.words import lengths_to_offsets, expand_ranges
from cardlake.session import ship_module_to_executors

ship_module_to_executors(__name__)


class SequenceBatch(NamedTuple):
    """A flattened batch of sequences, where sequence `s` is `items[first[s]:first[s + 1]]`.

    Item IDs are zero-based. Features are sparse: item `holders[n]` has feature `features[n]`.
    """

    items: np.ndarray
    first: np.ndarray
    holders: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class Crf:
    """A CRF with log potentials `weights[label, feature]` and `transitions[label, next label]`."""

    weights: np.ndarray
    transitions: np.ndarray

    def forward_backward(self, batch: SequenceBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the label marginals at each position and the expected transition counts.

        Positions are packed in time-major order, longest sequence first, so each time step is a
        contiguous slice. Messages are normalized at every step to prevent underflow.
        """
        scores = np.column_stack(
            [np.bincount(batch.holders, row[batch.features]) for row in self.weights]
        )
        potentials = np.exp(scores - scores.max(axis=1, keepdims=True)).astype(
            np.float32
        )
        exp_transitions = np.exp(self.transitions - self.transitions.max()).astype(
            np.float32
        )
        ones = np.ones((len(exp_transitions), 1), np.float32)

        lengths = np.diff(batch.first)
        longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max(initial=0))
        )
        seq_idx, step_idx = expand_ranges(np.zeros_like(batch_sizes), batch_sizes)
        positions = batch.first[longest_first][seq_idx] + step_idx
        step_bounds = list(pairwise(lengths_to_offsets(batch_sizes).tolist()))
        step_pairs = [
            (slice(a, a + c - b), slice(b, c))
            for (a, b), (_, c) in pairwise(step_bounds)
        ]

        emissions = potentials[batch.items[positions]]
        forward = emissions.copy()
        backward = np.ones_like(emissions)
        for prev_step, next_step in step_pairs:
            message = forward[next_step] * (forward[prev_step] @ exp_transitions)
            forward[next_step] = message / (message @ ones)
        for prev_step, next_step in reversed(step_pairs):
            message = emissions[next_step] * backward[next_step]
            emissions[next_step] = message = message / (message @ ones)
            backward[prev_step] = message @ exp_transitions.T

        forward /= (forward * backward) @ ones
        marginals = np.empty_like(forward)
        marginals[positions] = forward * backward
        next_idx = np.flatnonzero(step_idx)
        prev_idx = next_idx - batch_sizes[step_idx[next_idx] - 1]
        return marginals, exp_transitions * (forward[prev_idx].T @ emissions[next_idx])

    def gradients(
        self, batch: SequenceBatch, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log-likelihood gradients for `weights` and `transitions`.

        These are the expected minus the observed feature and transition counts.
        """
        errors, transition_grad = self.forward_backward(batch)
        errors[np.arange(len(labels)), labels] -= 1
        next_idx = np.setdiff1d(np.arange(len(labels)), batch.first)
        np.subtract.at(transition_grad, (labels[next_idx - 1], labels[next_idx]), 1)
        item_errors = (
            np.bincount(batch.items, column)[batch.holders] for column in errors.T
        )
        feature_count = self.weights.shape[1]
        return (
            np.array(
                [np.bincount(batch.features, row, feature_count) for row in item_errors]
            ),
            transition_grad,
        )


def train_crf(
    batches: Sequence[tuple[SequenceBatch, np.ndarray]],
    label_count: int,
    feature_count: int,
    epochs: int = 4,
    learning_rate: float = 0.3,
    l2_penalty: float = 1.0,
) -> Crf:
    """Train a CRF on labelled `batches`, maximizing L2-regularized log-likelihood with AdaGrad."""
    crf = Crf(
        np.zeros((label_count, feature_count), np.float32), np.zeros((label_count,) * 2)
    )
    params = (crf.weights, crf.transitions)
    grad_sq_sums = [np.ones_like(param) for param in params]
    for batch, labels in list(batches) * epochs:
        for param, grad_sq_sum, gradient in zip(
            params, grad_sq_sums, crf.gradients(batch, labels)
        ):
            gradient += l2_penalty / len(batches) * param
            grad_sq_sum += gradient**2
            param -= learning_rate * gradient / np.sqrt(grad_sq_sum)
    return crf
