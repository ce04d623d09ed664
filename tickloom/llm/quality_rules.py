"""Quality filtering with two fixed base rules and boosted trees over document statistics."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.boosted_trees import Forest, fit_forest
from tickloom.llm.corpus import to_utf8_bytes, with_struct_fields
from tickloom.llm.text_statistics import STATISTICS, compute_statistics, text_counts
from tickloom.llm.training import (
    MAX_TRAINING_BYTES,
    MAX_TRAINING_ROWS,
    collect_labelled_sample,
    lists_to_matrix,
)
from tickloom.llm.words import list_array, iter_text_slices

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    monotone_constraints: Mapping[str, int] = STATISTICS,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> Forest:
    """Fit boosted trees to ``labels.quality`` on a sample capped at ``max_rows`` and ``max_bytes``.

    ``monotone_constraints`` maps a statistic to 1 (score is non-decreasing) or -1 (non-increasing).
    By default, more symbols, capitals, exclamations or repetition never raise the score. With no
    labelled rows, every score is 0.5, so only the base rules affect the result.
    """

    @F.arrow_udf("array<double>")
    def statistics_udf(column: pa.Array) -> pa.Array:
        rows = np.concatenate(
            [
                compute_statistics(text_counts(texts))
                for texts in iter_text_slices(column)
            ]
        )
        return list_array(rows.ravel(), np.arange(len(rows) + 1) * len(STATISTICS))

    sample = collect_labelled_sample(
        docs,
        labels.select("doc_id", "quality"),
        statistics_udf(to_utf8_bytes()),
        max_rows,
        max_bytes,
    )
    return fit_forest(
        lists_to_matrix(sample["features"], len(STATISTICS)),
        lists_to_matrix(sample["labels"], 1)[:, 0],
        [monotone_constraints.get(name, 0) for name in STATISTICS],
    )


def apply_quality_rules(
    docs: DataFrame, forest: Forest, threshold: float = 0.5
) -> DataFrame:
    """Evaluate the quality rules on each row's full ``text``, without a shuffle.

    Words are separated by ASCII whitespace. These columns are added, or replaced if present:

    - ``n_words`` and ``word_chars``: the word count and total word length in code points.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in any 8-word window that occurs more than once in the text.
    - ``base_failed``: fewer than 20 words, or more than 30% of words in repeated windows.
    - ``rule_score``: the probability of good quality predicted by the trees.
    - ``kept``: the base rules pass and the score is at least ``threshold``.

    Null or empty text has no words and fails. Each input row produces one output row, including
    duplicates and rows with a null id. Empty input yields empty output.
    """
    schema = ", ".join([*(f"{name} long" for name in BASE_COUNTS), "rule_score double"])

    @F.arrow_udf(schema)
    def metrics_udf(column: pa.Array) -> pa.Array:
        batches = []
        for counts in map(text_counts, iter_text_slices(column)):
            scores = forest.probabilities(compute_statistics(counts))
            arrays = [*(counts[name] for name in BASE_COUNTS), scores]
            batches.append(
                pa.StructArray.from_arrays(arrays, [*BASE_COUNTS, "rule_score"])
            )
        return pa.concat_arrays(batches)

    word_count = F.col("n_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    )
    scored = with_struct_fields(
        docs, metrics_udf(to_utf8_bytes()), [*BASE_COUNTS, "rule_score"]
    )
    return scored.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("rule_score") >= threshold),
        }
    )
