"""Sparse binary feature matrices for the linear and factorisation models."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tickloom.llm.words import (
    list_array,
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
    segment_sums,
)


@dataclass(frozen=True)
class FeatureSets:
    """Distinct 31-bit feature ids per row, in compressed sparse row (CSR) layout.

    Row ``i`` is ``features[offsets[i] : offsets[i + 1]]``.
    """

    features: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, row_indices: np.ndarray, features: np.ndarray, num_rows: int
    ) -> "FeatureSets":
        """Build from (row index, feature id) pairs in any order, removing duplicates."""
        pairs = np.sort(row_indices << 31 | features.astype(np.int64))
        pairs = pairs[run_start_mask(pairs)]
        offsets = np.searchsorted(pairs, np.arange(num_rows + 1) << 31)
        return cls((pairs & (2**31 - 1)).astype(np.int32), offsets)

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> "FeatureSets":
        return cls(
            lists.flatten().to_numpy(),
            counts_to_offsets(lists.value_lengths().to_numpy()),
        )

    @classmethod
    def stacked(cls, parts: Sequence["FeatureSets"]) -> "FeatureSets":
        """Concatenate the rows of ``parts`` in order."""
        features = np.concatenate(
            [np.empty(0, np.int32), *(part.features for part in parts)]
        )
        counts = np.concatenate(
            [np.empty(0, np.int64), *(part.counts for part in parts)]
        )
        return cls(features, counts_to_offsets(counts))

    def to_arrow(self) -> pa.ListArray:
        return list_array(self.features, self.offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, row_indices: np.ndarray) -> "FeatureSets":
        """Select rows by index."""
        counts = self.counts[row_indices]
        return FeatureSets(
            self.features[concat_ranges(self.offsets[row_indices], counts)],
            counts_to_offsets(counts),
        )

    def where(self, mask: np.ndarray) -> "FeatureSets":
        """Filter the entries of ``features`` by a boolean mask, preserving all rows."""
        indices = np.flatnonzero(mask)
        return FeatureSets(
            self.features[indices], np.searchsorted(indices, self.offsets)
        )

    def numbered_by(self, vocabulary: np.ndarray) -> "FeatureSets":
        """Map features to indices in a sorted vocabulary, dropping out-of-vocabulary features."""
        indices = np.searchsorted(vocabulary, self.features).astype(np.int32)
        in_vocabulary = np.append(vocabulary, -1)[indices] == self.features
        return FeatureSets(indices, self.offsets).where(in_vocabulary)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum the feature weights for each row. Features index the last axis of ``weights``."""
        return segment_sums(
            weights.take(self.features, axis=-1), self.offsets, np.float64
        )

    def totals(self, row_values: np.ndarray, num_features: int) -> np.ndarray:
        """For each feature, sum ``row_values`` over the rows that contain it."""
        return np.bincount(
            self.features, np.repeat(row_values, self.counts), num_features
        )
