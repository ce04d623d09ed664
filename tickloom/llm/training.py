"""Shared classifier training utilities: bounded sampling, the holdout split and the optimiser."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.corpus import null_to_empty
from tickloom.session import materialize_as_parquet

MAX_TRAINING_ROWS = 20_000
MAX_TRAINING_BYTES = 96 * 2**20


def is_held_out() -> Column:
    """Return whether a document is in the evaluation holdout, a third of the ids chosen by hash."""
    bucket = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    return bucket.eqNullSafe(1)


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, features: Column, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect ``features`` and ``labels`` for up to ``max_rows`` texts and ``max_bytes`` of text.

    ``labels`` has ``doc_id`` and 0/1 columns, which are returned as one array. Label rows with a
    null are dropped, and conflicting labels for an id resolve to 1. Sampling and ordering are
    hash-based, so the result does not depend on partitioning. Rows with the same text and labels
    are deduplicated.
    """
    label_columns = [name for name in labels.columns if name != "doc_id"]
    sampled_labels = (
        labels.dropna()
        .groupBy("doc_id")
        .agg(
            F.array(*(F.max(F.col(name).cast("int")) for name in label_columns)).alias(
                "labels"
            )
        )
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    candidates = materialize_as_parquet(
        docs.drop("labels")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            F.xxhash64(null_to_empty("text"), "labels").alias("draw"),
            F.octet_length(null_to_empty("text")).alias("size"),
            features.alias("features"),
            "labels",
        )
    )
    sizes = (
        candidates.select("draw", "size").where(F.col("size") <= max_bytes).distinct()
    )
    sizes = sizes.orderBy("draw").limit(max_rows).toArrow()
    num_rows = int(
        np.searchsorted(np.cumsum(sizes["size"].to_numpy()), max_bytes, "right")
    )
    in_budget = (
        F.col("draw") <= sizes["draw"][num_rows - 1].as_py()
        if num_rows
        else F.lit(False)
    )
    sample = (
        candidates.where(in_budget & (F.col("size") <= max_bytes))
        .groupBy("draw")
        .agg(F.min("features").alias("features"), F.min("labels").alias("labels"))
    )
    sorted_sample = _sort_by_sample_key(sample.toArrow())
    pa.default_memory_pool().release_unused()
    return sorted_sample


def _sort_by_sample_key(sample: pa.Table) -> pa.Table:
    """Sort into the system memory pool, as Arrow's default pool retains memory after training."""
    return pc.take(
        sample, pc.sort_indices(sample["draw"]), memory_pool=pa.system_memory_pool()
    )


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert Arrow lists of length ``width`` to a matrix with one row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), width)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def prior_logit(labels: np.ndarray) -> float:
    """Return the log-odds of label 1, smoothed to stay finite, or 0 if there are no labels."""
    positives = labels.sum()
    return float(np.log((positives + 0.5) / (len(labels) - positives + 0.5)))


class Adagrad:
    """In-place gradient descent on one array, with an adaptive learning rate per parameter."""

    def __init__(self, values: np.ndarray, rate: float, damping: float):
        self.values = values
        self._rate = rate
        self._squares = np.full_like(values, damping)

    def step(
        self, gradient: np.ndarray, indices=slice(None), lasso: float = 0.0
    ) -> None:
        """Update the values at ``indices`` along the last axis, then apply L1 soft-thresholding."""
        self._squares[..., indices] += gradient**2
        rate = self._rate / np.sqrt(self._squares[..., indices])
        updated = self.values[..., indices] - rate * gradient
        if lasso:
            updated = np.sign(updated) * np.maximum(np.abs(updated) - rate * lasso, 0)
        self.values[..., indices] = updated
