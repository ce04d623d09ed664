"""Gradient-boosted trees for binary labels, with monotonic constraints, stored as flat arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tickloom.llm.training import prior_logit, sigmoid

MAX_BINS = 256
L2_PENALTY = 1.0
MIN_LEAF_ROWS = 3
MIN_GAIN = 0.5

_NODE_DTYPE = np.dtype(
    [
        ("feature", "i4"),
        ("threshold", "f8"),
        ("left", "i4"),
        ("right", "i4"),
        ("value", "f8"),
    ]
)


@dataclass(frozen=True)
class Forest:
    """A tree ensemble with all nodes stored in one structured array.

    A row goes ``left`` if its ``feature`` is at most ``threshold``, otherwise ``right``. Leaves
    point to themselves, so traversal is ``depth`` vectorised steps over all rows and trees.
    """

    nodes: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def logits(self, rows: np.ndarray) -> np.ndarray:
        node_ids = np.tile(self.roots, (len(rows), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(rows, self.nodes["feature"][node_ids], axis=1)
            left_mask = values <= self.nodes["threshold"][node_ids]
            node_ids = np.where(
                left_mask, self.nodes["left"][node_ids], self.nodes["right"][node_ids]
            )
        return self.bias + self.nodes["value"][node_ids].sum(axis=1)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(rows))


def fit_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    monotonic_constraints: Sequence[int],
    trees: int = 60,
    max_depth: int = 4,
    rate: float = 0.2,
) -> Forest:
    """Fit histogram-based boosted trees using Newton steps on the logistic loss.

    Predictions are non-decreasing in features with constraint 1 and non-increasing in features
    with constraint -1. With no training rows, the model always predicts 0.5.
    """
    builder = _TreeBuilder(rows, np.asarray(monotonic_constraints), rate)
    bias = prior_logit(labels)
    logits = np.full(len(rows), bias)
    roots = [builder.add_tree(logits, labels, max_depth) for _ in range(trees)]
    return Forest(
        np.array(builder.nodes, _NODE_DTYPE), np.array(roots, np.int32), max_depth, bias
    )


def _compute_bin_thresholds(values: np.ndarray) -> np.ndarray:
    """Return up to ``MAX_BINS - 1`` midpoint thresholds, at quantiles and the widest gaps."""
    sorted_values = np.sort(values)
    gaps = np.diff(sorted_values)
    split_indices = np.flatnonzero(gaps)
    if len(split_indices) >= MAX_BINS:
        quantiles = np.linspace(0, split_indices[-1], MAX_BINS // 2)
        widest = np.argsort(gaps, kind="stable")[1 - MAX_BINS // 2 :]
        split_indices = np.union1d(
            split_indices[np.searchsorted(split_indices, quantiles)], widest
        )
    return (sorted_values[split_indices] + sorted_values[split_indices + 1]) / 2


class _TreeBuilder:
    """Builds trees from binned features and appends their nodes to a shared list."""

    def __init__(
        self, rows: np.ndarray, monotonic_constraints: np.ndarray, rate: float
    ):
        self.nodes: list[tuple] = []
        self._cuts = [_compute_bin_thresholds(values) for values in rows.T]
        self._bins = np.array(
            [np.searchsorted(*pair) for pair in zip(self._cuts, rows.T)]
        )
        self._directions = monotonic_constraints
        self._rate = rate

    def add_tree(self, logits: np.ndarray, labels: np.ndarray, max_depth: int) -> int:
        """Build one tree, update ``logits`` in place and return the index of its root."""
        probs = sigmoid(logits)
        residuals = labels - probs
        hessians = probs * (1 - probs)

        def build_node(
            row_indices: np.ndarray, remaining_depth: int, low: float, high: float
        ) -> int:
            stats = residuals[row_indices], hessians[row_indices]
            split = (
                self._best_split(row_indices, *stats, low, high)
                if remaining_depth
                else None
            )
            if split is None:
                value = self._rate * np.clip(
                    stats[0].sum() / (stats[1].sum() + L2_PENALTY), low, high
                )
                logits[row_indices] += value
                self.nodes.append((0, np.inf, len(self.nodes), len(self.nodes), value))
                return len(self.nodes) - 1

            # Enforce monotonicity by bounding each subtree's leaf values at the midpoint.
            feature, split_bin, midpoint = split
            child_bounds = {
                0: ((low, high), (low, high)),
                1: ((low, midpoint), (midpoint, high)),
                -1: ((midpoint, high), (low, midpoint)),
            }[self._directions[feature]]
            left_mask = self._bins[feature, row_indices] <= split_bin
            left = build_node(
                row_indices[left_mask], remaining_depth - 1, *child_bounds[0]
            )
            right = build_node(
                row_indices[~left_mask], remaining_depth - 1, *child_bounds[1]
            )
            self.nodes.append(
                (feature, self._cuts[feature][split_bin], left, right, 0.0)
            )
            return len(self.nodes) - 1

        return build_node(np.arange(len(labels)), max_depth, -np.inf, np.inf)

    def _best_split(
        self,
        row_indices: np.ndarray,
        residuals: np.ndarray,
        hessians: np.ndarray,
        low: float,
        high: float,
    ) -> tuple[int, int, float] | None:
        """Return the feature, bin and mean child value of the highest-gain valid split, or None."""
        bins = self._bins[:, row_indices]

        def sum_by_side(weights: np.ndarray | None) -> np.ndarray:
            left = np.cumsum(
                [np.bincount(column, weights, MAX_BINS) for column in bins], axis=1
            )
            return np.stack([left, left[:, -1:] - left])

        counts = sum_by_side(None)
        resid_sums = sum_by_side(residuals)
        hess_sums = sum_by_side(hessians)
        values = np.clip(resid_sums / (hess_sums + L2_PENALTY), low, high)
        scores = (2 * resid_sums * values - (hess_sums + L2_PENALTY) * values**2).sum(
            axis=0
        )
        is_monotonic = self._directions[:, None] * (values[1] - values[0]) >= 0
        gains = np.where(
            is_monotonic & (counts.min(axis=0) >= MIN_LEAF_ROWS),
            scores - scores[:, -1:],
            0,
        )
        feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
        if gains[feature, split_bin] <= MIN_GAIN:
            return None
        return int(feature), int(split_bin), float(values[:, feature, split_bin].mean())
