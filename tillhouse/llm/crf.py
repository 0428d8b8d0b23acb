"""A binary linear-chain conditional random field (CRF), vectorized over batches of sequences.

Sequences are concatenated, so forward and backward messages are prefix products of 2 x 2
matrices. A pairwise scan computes them with linear work and a logarithmic number of array
operations, regardless of the maximum sequence length.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SequenceBatch:
    """Concatenated sequences, with a column of feature IDs and a sequence-start flag per token."""

    features: np.ndarray
    firsts: np.ndarray


def _propagate_messages(messages: np.ndarray, matrices: np.ndarray) -> np.ndarray:
    unnormalized = messages[0] * matrices[0] + messages[1] * matrices[1]
    return unnormalized / (unnormalized[0] + unnormalized[1])


def _compute_forward_messages(matrices: np.ndarray) -> np.ndarray:
    """Return normalized messages: column t is a uniform row vector times the first t matrices."""
    n_matrices = matrices.shape[-1]
    messages = np.full((2, n_matrices + 1), 0.5)
    if n_matrices:
        left = matrices[..., : n_matrices - 1 : 2]
        right = matrices[..., 1::2]
        pair_products = left[:, :1] * right[0] + left[:, 1:] * right[1]
        messages[:, ::2] = _compute_forward_messages(
            pair_products / pair_products.sum(axis=(0, 1))
        )
        messages[:, 1::2] = _propagate_messages(
            messages[:, :n_matrices:2], matrices[..., ::2]
        )
    return messages


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary CRF with per-feature emission weights for tag 1 and tag transition scores."""

    weights: np.ndarray
    transitions: np.ndarray

    def pair_marginals(self, batch: SequenceBatch) -> np.ndarray:
        """Return pairwise marginals, where entry [a, b, t] is P(tag[t - 1] = a, tag[t] = b)."""
        scores = self.weights.take(batch.features).sum(axis=0, dtype=np.float64)
        potentials = np.where(batch.firsts, 1.0, np.exp(self.transitions)[..., None])
        potentials[:, 1] *= np.exp(scores.clip(-30, 30))
        forward = _compute_forward_messages(potentials)[:, :-1]
        backward = _compute_forward_messages(potentials.swapaxes(0, 1)[..., ::-1])[
            :, -2::-1
        ]
        joint = forward[:, None] * potentials * backward
        return joint / joint.sum(axis=(0, 1))

    def marginals(self, batch: SequenceBatch) -> np.ndarray:
        """Return the probability of tag 1 for each token, given its whole sequence."""
        return self.pair_marginals(batch)[:, 1].sum(axis=0)

    def gradients(
        self, batch: SequenceBatch, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return negative log-likelihood gradients for the feature weights and transitions.

        Each gradient is the expected count minus the observed count.
        """
        residuals = self.pair_marginals(batch)
        residuals[np.roll(tags, 1), tags, np.arange(len(tags))] -= 1
        token_gradients = np.tile(residuals[:, 1].sum(axis=0), len(batch.features))
        weight_gradients = np.bincount(
            batch.features.ravel(), token_gradients, len(self.weights)
        )
        return weight_gradients, residuals @ ~batch.firsts


def fit_crf(
    batches: Sequence[tuple[SequenceBatch, np.ndarray]],
    feature_count: int,
    steps: int,
    learning_rate: float = 1.0,
) -> LinearChainCRF:
    """Fit a CRF to binary tags by maximum likelihood, using AdaGrad with one batch per step."""
    model = LinearChainCRF(np.zeros(feature_count, np.float32), np.zeros((2, 2)))
    parameters = (model.weights, model.transitions)
    squared_grad_sums = [np.ones_like(param) for param in parameters]
    for step in range(steps if batches else 0):
        gradients = model.gradients(*batches[step % len(batches)])
        for param, squared_grad_sum, gradient in zip(
            parameters, squared_grad_sums, gradients
        ):
            gradient = gradient.astype(param.dtype)
            squared_grad_sum += gradient * gradient
            param -= learning_rate * gradient / np.sqrt(squared_grad_sum)
    return model
