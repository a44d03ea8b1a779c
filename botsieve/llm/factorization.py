"""A factorization machine (Rendle, 2010) on sparse rows of hashed terms, trained with regularised dual averaging.

Each term has a linear weight and a latent factor vector, and each pair of terms in a row adds the dot product of their
vectors to the row's score. All terms are used in training. Regularisation (Xiao, 2010) then leaves most weights and
vectors at exactly zero, so the thousands of uninformative terms in a long text add no noise to its score.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from botsieve.llm.words import lookup_hashes, counts_to_offsets, concat_ranges

# Interactions are scaled down proportionally in rows with more terms than this, since most pairs are far apart.
FULL_PAIR_TERMS = 64

_BATCH_SIZE = 64
_INIT_SCALE = 0.03
_MIN_ERROR = 0.1
# Initial gradient norms for the adaptive step size. They damp early updates, which keeps rare terms from overfitting.
_WEIGHT_INERTIA, _FACTOR_INERTIA = 10.0, 20.0


@dataclass(frozen=True)
class FitConfig:
    """Training hyperparameters for a model with ``factors`` latent dimensions.

    A weight or vector stays zero unless its accumulated gradient per epoch exceeds its penalty. Each step drops a
    ``dropout`` fraction of the terms from the linear part, to prevent co-adaptation of terms that often co-occur.
    """

    factors: int = 8
    steps: int = 800
    weight_rate: float = 1.0
    factor_rate: float = 0.3
    weight_penalty: float = 2.0
    factor_penalty: float = 10.0
    dropout: float = 0.3


def _sum_by_row(row_ids: np.ndarray, values: np.ndarray, n_rows: int) -> np.ndarray:
    """Sum the rows of ``values``, grouped by ``row_ids``."""
    return (
        np.array([np.bincount(row_ids, column, n_rows) for column in values.T])
        .reshape(-1, n_rows)
        .T
    )


def _interaction_scales(lengths: np.ndarray) -> np.ndarray:
    return FULL_PAIR_TERMS / np.maximum(lengths, FULL_PAIR_TERMS)


def _pairwise_interactions(
    row_ids: np.ndarray, vectors: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sum of pairwise dot products, computed in linear time, and the sum of its vectors."""
    sums = _sum_by_row(row_ids, vectors, n_rows)
    return (
        np.square(sums).sum(axis=1)
        - np.bincount(row_ids, np.square(vectors).sum(axis=1), n_rows)
    ) / 2, sums


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class FactorizationMachine:
    """A sparse model: the sorted ``terms`` that have a nonzero parameter, with their ``weights`` and ``vectors``."""

    bias: float
    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def logits(self, terms: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each row's logit, given the flattened ``terms`` (distinct within a row) and the row ``lengths``."""
        positions, term_idx = lookup_hashes(self.terms, terms.astype(np.int64))
        row_ids = (
            np.searchsorted(counts_to_offsets(lengths), positions, side="right") - 1
        )
        interactions, _ = _pairwise_interactions(
            row_ids, self.vectors[term_idx], len(lengths)
        )
        return (
            self.bias
            + np.bincount(row_ids, self.weights[term_idx], len(lengths))
            + _interaction_scales(lengths) * interactions
        )

    @classmethod
    def average(cls, models: Sequence[FactorizationMachine]) -> FactorizationMachine:
        """Return a model that predicts the mean logit of ``models``. Their factor vectors are concatenated."""
        terms = np.unique(np.concatenate([model.terms for model in models]))
        weights, vectors = np.zeros(len(terms)), []
        for model in models:
            term_idx = np.searchsorted(terms, model.terms)
            weights[term_idx] += model.weights / len(models)
            vectors.append(np.zeros((len(terms), model.vectors.shape[1])))
            vectors[-1][term_idx] = model.vectors / np.sqrt(len(models))
        return cls(
            np.mean([model.bias for model in models]),
            terms,
            weights,
            np.hstack(vectors),
        )


class _DualAveragingParams:
    """Parameter groups computed lazily from accumulated gradients, so a step updates only the groups in its batch."""

    def __init__(
        self, initial: np.ndarray, rate: float, inertia: float, penalties: np.ndarray
    ) -> None:
        self.pull = (initial * (inertia / rate)).astype(np.float32, copy=False)
        self.squares = np.full(len(initial), inertia**2, np.float32)
        self.strength = np.linalg.norm(self.pull, axis=1)
        self.rate = rate
        self.penalties = penalties.astype(np.float32)

    def nonzero(
        self, groups: np.ndarray, epochs: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in ``groups`` that are nonzero after ``epochs`` epochs, and their values."""
        excess = self.strength[groups] - epochs * self.penalties[groups]
        positions = np.flatnonzero(excess > 0)
        active = groups[positions]
        scale = (
            self.rate
            * excess[positions]
            / self.strength[active]
            / np.sqrt(self.squares[active])
        )
        return positions, scale[:, None] * self.pull[active]

    def add(self, groups: np.ndarray, gradients: np.ndarray) -> None:
        """Apply one gradient step. Gradients of a repeated group are summed."""
        unique_groups, inverse = np.unique(groups, return_inverse=True)
        if len(unique_groups):
            grad_sums = _sum_by_row(inverse, gradients, len(unique_groups))
            self.pull[unique_groups] -= grad_sums
            self.squares[unique_groups] += np.square(grad_sums).sum(axis=1)
            self.strength[unique_groups] = np.linalg.norm(
                self.pull[unique_groups], axis=1
            )


def _abs_log_rate_ratio(
    columns: np.ndarray, is_positive: np.ndarray, pos_rate: float, n_columns: int
) -> np.ndarray:
    """Return the absolute log ratio of each term's rates in the two classes, used to relax only its weight penalty."""
    pos_counts, neg_counts = (
        np.bincount(columns[mask], minlength=n_columns)
        for mask in (is_positive, ~is_positive)
    )
    return (
        np.abs(np.log((pos_counts / pos_rate + 1) / (neg_counts / (1 - pos_rate) + 1)))
        + 0.05
    )


def fit(
    terms: np.ndarray, lengths: np.ndarray, labels: np.ndarray, config: FitConfig
) -> FactorizationMachine:
    """Train a model by minimising log loss on rows of terms with 0/1 labels. Training is deterministic."""
    vocab = np.unique(terms)
    columns = np.searchsorted(vocab, terms).astype(np.int32)
    offsets = counts_to_offsets(lengths)
    rng = np.random.default_rng(0)
    pos_rate = (labels.sum() + 1) / (len(labels) + 3)
    log_ratios = _abs_log_rate_ratio(
        columns, np.repeat(labels == 1, lengths), pos_rate, len(vocab)
    )
    init_weights = np.zeros((len(vocab), 1))
    weights = _DualAveragingParams(
        init_weights,
        config.weight_rate,
        _WEIGHT_INERTIA,
        config.weight_penalty / log_ratios,
    )
    init_vectors = _INIT_SCALE * rng.standard_normal(
        (len(vocab), config.factors), np.float32
    )
    vectors = _DualAveragingParams(
        init_vectors,
        config.factor_rate,
        _FACTOR_INERTIA,
        np.full(len(vocab), config.factor_penalty),
    )
    bias = np.log(pos_rate / (1 - pos_rate))
    bias_sq_grad_sum = 1.0
    batch_size = min(_BATCH_SIZE, len(labels))

    n_epochs = config.steps * batch_size / len(labels)
    order = np.concatenate(
        [rng.permutation(len(labels)) for _ in range(int(n_epochs) + 1)]
    )
    for step, batch in enumerate(
        order[: config.steps * batch_size].reshape(-1, batch_size)
    ):
        epochs = step * batch_size / len(labels)
        scales = _interaction_scales(lengths[batch])
        term_ids = columns[concat_ranges(offsets[batch], lengths[batch])]
        row_ids = np.repeat(np.arange(batch_size), lengths[batch])
        retained_idx = np.flatnonzero(
            rng.random(len(term_ids), np.float32) >= config.dropout
        )
        weight_idx, values = weights.nonzero(term_ids[retained_idx], epochs)
        vector_idx, active_vectors = vectors.nonzero(
            term_ids, epochs * step / config.steps
        )
        interactions, vector_sums = _pairwise_interactions(
            row_ids[vector_idx], active_vectors, batch_size
        )
        logits = (
            bias
            + np.bincount(row_ids[retained_idx[weight_idx]], values[:, 0], batch_size)
            + scales * interactions
        )
        errors = sigmoid(logits) - labels[batch]

        bias_sq_grad_sum += errors.sum() ** 2
        bias -= config.weight_rate * errors.sum() / np.sqrt(bias_sq_grad_sum)
        # Stochastically round small errors to zero or +/-_MIN_ERROR. This is unbiased and skips most updates.
        logit_grads = np.sign(errors) * np.maximum(np.abs(errors), _MIN_ERROR)
        update_mask = (np.abs(errors) > _MIN_ERROR * rng.random(batch_size))[row_ids]
        retained_idx = retained_idx[update_mask[retained_idx]]
        weights.add(term_ids[retained_idx], logit_grads[row_ids[retained_idx], None])
        if len(vector_idx):
            update_idx = np.flatnonzero(update_mask)
            other_sums = vector_sums[row_ids[update_idx]]
            other_sums[
                np.searchsorted(update_idx, vector_idx[update_mask[vector_idx]])
            ] -= active_vectors[update_mask[vector_idx]]
            vectors.add(
                term_ids[update_idx],
                (logit_grads * scales)[row_ids[update_idx], None] * other_sums,
            )

    parameters = np.zeros((len(vocab), 1 + config.factors), np.float32)
    all_term_ids = np.arange(len(vocab))
    for view, state in ((parameters[:, :1], weights), (parameters[:, 1:], vectors)):
        positions, values = state.nonzero(all_term_ids, n_epochs)
        view[positions] = values
    nonzero_idx = np.flatnonzero(parameters.any(axis=1))
    values = parameters[nonzero_idx].astype(np.float64)
    return FactorizationMachine(
        float(bias), vocab[nonzero_idx].astype(np.int64), values[:, 0], values[:, 1:]
    )
