"""A second-order factorisation machine (Rendle, 2010) for binary classification."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tickloom.llm.sparse import FeatureSets
from tickloom.llm.training import Adagrad, prior_logit, sigmoid

BATCH_ROWS = 64
L2_PENALTY = 0.02


@dataclass(frozen=True)
class Rows:
    """Model inputs: dense columns, which take the first feature indices, and sparse fields.

    Within a row, a field's features share one value that normalises the field to unit L2 norm.
    No feature may belong to two fields.
    """

    dense: np.ndarray
    fields: Sequence[FeatureSets]

    def take(self, indices: np.ndarray) -> "Rows":
        return Rows(self.dense[indices], [field.take(indices) for field in self.fields])

    def times(self, weights: np.ndarray, power: int = 1) -> np.ndarray:
        """Sum ``weight * value ** power`` over the features of each row."""
        sums = np.einsum(
            "...f,rf->...r", weights[..., : self.dense.shape[1]], self.dense**power
        )
        for field in self.fields:
            sums += field.sums(weights) * _unit_norm_scale(field) ** power
        return sums

    def totals(self, row_values: np.ndarray, width: int, power: int = 1) -> np.ndarray:
        """Sum ``row value * value ** power`` over all rows for each feature."""
        totals = np.zeros(width)
        totals[: self.dense.shape[1]] = row_values @ self.dense**power
        for field in self.fields:
            totals += field.totals(row_values * _unit_norm_scale(field) ** power, width)
        return totals

    def compacted(self) -> tuple[np.ndarray, "Rows"]:
        """Return the active feature ids and the rows with features reindexed against them."""
        sparse_ids = (field.features for field in self.fields)
        active_ids = np.unique(
            np.concatenate([np.arange(self.dense.shape[1]), *sparse_ids])
        )
        return active_ids, Rows(
            self.dense, [field.numbered_by(active_ids) for field in self.fields]
        )


@dataclass(frozen=True)
class FactorisationMachine:
    """``factors`` has one column per feature; their dot products are the interaction weights."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    squared_norms: np.ndarray

    @classmethod
    def of(
        cls, bias: float, weights: np.ndarray, factors: np.ndarray
    ) -> "FactorisationMachine":
        return cls(bias, weights, factors, (factors**2).sum(axis=0))

    def logits(self, rows: Rows) -> np.ndarray:
        """Compute logits in linear time, with interactions as (squared sum - sum of squares) / 2."""
        interactions = (rows.times(self.factors) ** 2).sum(axis=0) - rows.times(
            self.squared_norms, 2
        )
        return self.bias + rows.times(self.weights) + interactions / 2


def fit_factorisation_machine(
    rows: Rows,
    labels: np.ndarray,
    width: int,
    rank: int = 8,
    steps: int = 400,
    seed: int = 0,
) -> FactorisationMachine:
    """Minimise the logistic loss over ``steps`` mini-batches. With no rows, all logits are 0."""
    if not len(labels):
        return FactorisationMachine.of(0.0, np.zeros(width), np.zeros((rank, width)))

    rng = np.random.default_rng(seed)
    bias = Adagrad(np.array([prior_logit(labels)]), rate=0.3, damping=1.0)
    weights = Adagrad(np.zeros(width), rate=0.3, damping=1.0)
    factors = Adagrad(rng.normal(0, 0.01, (rank, width)), rate=0.05, damping=1.0)
    for _ in range(steps):
        batch_indices = rng.choice(
            len(labels), min(BATCH_ROWS, len(labels)), replace=False
        )
        active_ids, batch = rows.take(batch_indices).compacted()
        model = FactorisationMachine.of(
            bias.values[0], weights.values[active_ids], factors.values[:, active_ids]
        )
        errors = sigmoid(model.logits(batch)) - labels[batch_indices]

        all_pairs_grad = np.array(
            [
                batch.totals(errors * s, len(active_ids))
                for s in batch.times(model.factors)
            ]
        )
        self_interaction_grad = model.factors * batch.totals(errors, len(active_ids), 2)
        factors.step(
            all_pairs_grad - self_interaction_grad + L2_PENALTY * model.factors,
            active_ids,
        )
        weights.step(
            batch.totals(errors, len(active_ids)) + L2_PENALTY * model.weights,
            active_ids,
        )
        bias.step(errors.sum(keepdims=True))
    return FactorisationMachine.of(
        float(bias.values[0]), weights.values, factors.values
    )


def _unit_norm_scale(field: FeatureSets) -> np.ndarray:
    return np.maximum(field.counts, 1) ** -0.5
