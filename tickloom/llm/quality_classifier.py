"""Quality classifier using a factorisation machine over words, text statistics and metadata."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tickloom.llm.corpus import to_utf8_bytes
from tickloom.llm.factorisation import (
    FactorisationMachine,
    Rows,
    fit_factorisation_machine,
)
from tickloom.llm.sparse import FeatureSets
from tickloom.llm.text_statistics import STATISTICS, compute_statistics, text_counts
from tickloom.llm.training import (
    MAX_TRAINING_BYTES,
    MAX_TRAINING_ROWS,
    collect_labelled_sample,
    lists_to_matrix,
    sigmoid,
)
from tickloom.llm.words import Texts, list_array, iter_text_slices

METADATA_BUCKETS = 2**12
WORD_BUCKETS = 2**16
MAX_Z_SCORE = 4

# Feature ids are assigned in this order: statistics, metadata buckets, word buckets.
_METADATA_OFFSET = len(STATISTICS)
_WORD_OFFSET = _METADATA_OFFSET + METADATA_BUCKETS
_MIN_SCALE = 0.05


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted factorisation machine with its standardisation parameters and metadata columns."""

    machine: FactorisationMachine
    centres: np.ndarray
    spreads: np.ndarray
    metadata: tuple[str, ...]


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    rank: int = 8,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> QualityClassifier:
    """Fit a classifier to ``labels.quality`` on a sample capped at ``max_rows`` and ``max_bytes``.

    The features are hashed words, text statistics and the ``metadata`` columns. Numeric metadata
    is bucketed by order of magnitude, other types are categorical, and null is its own category.
    With no labelled rows, every score is 0.5.
    """

    @F.arrow_udf("statistics array<double>, words array<int>")
    def features_udf(column: pa.Array) -> pa.Array:
        statistics, words = zip(*map(_extract_features, iter_text_slices(column)))
        offsets = np.arange(len(column) + 1) * len(STATISTICS)
        dense = list_array(np.concatenate(statistics).ravel(), offsets)
        sparse = FeatureSets.stacked(words).to_arrow()
        return pa.StructArray.from_arrays([dense, sparse], ["statistics", "words"])

    features = F.struct(
        features_udf(to_utf8_bytes()).alias("text"),
        _metadata_feature_ids(docs, metadata).alias("tags"),
    )
    sample = collect_labelled_sample(
        docs, labels.select("doc_id", "quality"), features, max_rows, max_bytes
    )
    text_features, metadata_ids = sample["features"].combine_chunks().flatten()
    statistics = lists_to_matrix(text_features.field("statistics"), len(STATISTICS))
    scaling_data = statistics if len(statistics) else np.zeros((1, len(STATISTICS)))
    centres = scaling_data.mean(axis=0)
    scales = np.maximum(scaling_data.std(axis=0), _MIN_SCALE)
    rows = Rows(
        _standardise(statistics, centres, scales),
        [
            FeatureSets.from_arrow(metadata_ids),
            FeatureSets.from_arrow(text_features.field("words")),
        ],
    )
    machine = fit_factorisation_machine(
        rows,
        lists_to_matrix(sample["labels"], 1)[:, 0],
        _WORD_OFFSET + WORD_BUCKETS,
        rank,
    )
    return QualityClassifier(machine, centres, scales, tuple(metadata))


def score_quality(
    docs: DataFrame, model: QualityClassifier, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (probability of good quality) and ``predicted`` (1 if ``score >= threshold``).

    Scores the full text without a shuffle, treating null text as empty. Each input row produces
    one output row, including duplicates and rows with a null id. Existing columns with these
    names are replaced, and empty input yields empty output.
    """

    @F.arrow_udf("double")
    def score_udf(column: pa.Array, metadata_ids: pa.Array) -> pa.Array:
        logits = []
        for texts in iter_text_slices(column):
            statistics, words = _extract_features(texts)
            batch_metadata = FeatureSets.from_arrow(metadata_ids[: len(texts)])
            metadata_ids = metadata_ids[len(texts) :]
            dense = _standardise(statistics, model.centres, model.spreads)
            logits.append(model.machine.logits(Rows(dense, [batch_metadata, words])))
        return pa.array(sigmoid(np.concatenate(logits)))

    scored = docs.withColumn(
        "score", score_udf(to_utf8_bytes(), _metadata_feature_ids(docs, model.metadata))
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _extract_features(texts: Texts) -> tuple[np.ndarray, FeatureSets]:
    """Return the statistics and hashed word features for each text."""
    words = texts.lower().words()
    buckets = _WORD_OFFSET + (words.hashes() & (WORD_BUCKETS - 1))
    return compute_statistics(text_counts(texts)), FeatureSets.of(
        words.owners, buckets, len(texts)
    )


def _standardise(
    statistics: np.ndarray, centres: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    return np.clip((statistics - centres) / scales, -MAX_Z_SCORE, MAX_Z_SCORE)


def _metadata_feature_ids(docs: DataFrame, metadata: Sequence[str]) -> Column:
    """Hash each row's metadata into an array of distinct feature ids."""

    def hash_to_bucket(name: str) -> Column:
        value = F.col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = F.signum(value) * F.floor(F.log2(F.abs(value.cast("double")) + 1))
        hashed = F.xxhash64(F.lit(name), value.cast("string"))
        return _METADATA_OFFSET + F.pmod(hashed, F.lit(METADATA_BUCKETS))

    return F.array_distinct(F.array(*map(hash_to_bucket, metadata)).cast("array<int>"))
