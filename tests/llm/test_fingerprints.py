import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    has_no_python_udfs,
    with_conflicting_columns,
)
from tickloom.llm.fingerprints import (
    DEFAULT_CELLS,
    compare_versions,
    fingerprint,
    fingerprint_difference,
    paragraph_digests,
)


def paragraphs(text: str | None) -> set[bytes]:
    return {line for line in (text or "").encode().split(b"\n") if line.strip()}


def numbered(numbers) -> str:
    return "\n".join(f"paragraph {n}" for n in numbers)


def make_versions_df(spark, pairs):
    return spark.createDataFrame(pairs, "old string, new string").coalesce(3)


def test_compare_versions_matches_paragraph_set_differences(spark):
    rng = random.Random(5)
    pairs = [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:]),
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
        (None, None),
    ]
    for size in (1, 2, 5, 10, 20, 40, 80) * 15:
        pairs.append(
            tuple(numbered(rng.choices(range(2 * size), k=size)) for _ in range(2))
        )
    pairs.append((numbered(range(12_000)), numbered(range(8000, 20_000))))
    versions_df = with_conflicting_columns(
        make_versions_df(spark, pairs), "fingerprint", "new_difference", "digests"
    )
    compared_df = compare_versions(versions_df, "old", "new")
    old = paragraph_digests("old")
    new = paragraph_digests("new")
    removed = F.array_except(old, new)
    added = F.array_except(new, old)
    result_df = compared_df.withColumns({"gone": removed, "come": added})

    assert has_no_python_udfs(compared_df)
    for pair, row in zip(pairs, result_df.collect(), strict=True):
        left, right = map(paragraphs, pair)
        difference = row.new_difference
        assert (difference.only_left, difference.only_right) == (
            sorted(row.gone),
            sorted(row.come),
        )
        assert (len(row.gone), len(row.come)) == (len(left - right), len(right - left))
        assert difference.likeness == (
            len(left & right) / len(left | right) if left | right else 1
        )
        assert (row.fingerprint == row.new_fingerprint) == (left == right)


def test_cell_count_scales_with_difference_size_not_text_size(spark):
    pairs = [(numbered(range(5000)), numbered(range(n, 5000 + n))) for n in (2, 200)]
    small, large = compare_versions(
        make_versions_df(spark, pairs), "old", "new"
    ).collect()

    assert (
        small.new_difference.cells == DEFAULT_CELLS < 400 < large.new_difference.cells
    )
    assert small.fingerprint.count("|") == DEFAULT_CELLS


def test_fingerprint_difference_does_not_require_original_texts(spark):
    pairs = [(numbered(range(500)), numbered(range(n, 502))) for n in (3, 400)]
    old, new = fingerprint("old"), fingerprint("new")
    similar, dissimilar = (
        make_versions_df(spark, pairs)
        .select(
            old.alias("old"), new.alias("new"), fingerprint("new", 96).alias("larger")
        )
        .select(
            fingerprint_difference(F.col("old"), F.col("new")).alias("found"),
            fingerprint_difference(F.col("old"), F.col("larger")).alias("mismatched"),
        )
        .collect()
    )
    assert (len(similar.found.only_left), len(similar.found.only_right)) == (3, 2)
    assert similar.found.complete and not dissimilar.found.complete
    assert similar.mismatched is None


def test_compare_versions_handles_empty_input_and_rejects_too_few_cells(spark):
    assert compare_versions(make_versions_df(spark, []), "old", "new").collect() == []
    with pytest.raises(ValueError):
        compare_versions(make_versions_df(spark, []), "old", "new", cells=2)
