"""Tests for the quality rules, the quality classifier and their underlying models."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    junk,
    make_labelled_documents,
    prose,
    with_conflicting_columns,
)
from tickloom.llm.boosted_trees import fit_forest
from tickloom.llm.factorisation import (
    FactorisationMachine,
    Rows,
    fit_factorisation_machine,
)
from tickloom.llm.quality_classifier import fit_quality_classifier, score_quality
from tickloom.llm.quality_rules import (
    BASE_COUNTS,
    apply_quality_rules,
    fit_quality_rules,
)
from tickloom.llm.sparse import FeatureSets
from tickloom.llm.text_statistics import text_counts
from tickloom.llm.training import collect_labelled_sample
from tickloom.llm.words import Texts

EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "no id"),
    (3, "one"),
    (50, "word " * 100_000),
]


def counted_by_hand(text: str | None) -> tuple:
    words = (text or "").encode().split()
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        n + offset
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(words),
        len(b"".join(words).decode()),
        sum(char in "#*$%&|<>" for char in text or ""),
        sum(line in lines[:index] for index, line in enumerate(lines)),
        len(repeated),
    )


@pytest.fixture(scope="module")
def examples() -> list[tuple]:
    rng = random.Random(4)
    labels = rng.choices([1, 0], [3, 1], k=400)
    return [
        ((prose if label else junk)(rng, rng.randint(30, 300)), label)
        for label in labels
    ]


@pytest.fixture(scope="module")
def tables(spark, examples):
    return make_labelled_documents(spark, examples, "quality")


@given(
    st.lists(st.lists(st.sampled_from(["a ", "a ", "a\n", "é#\t", "\n", "long-word-"])))
)
def test_text_counts_match_python_reference(fragment_lists):
    texts = ["".join(fragments * 3) for fragments in fragment_lists]
    counts = text_counts(Texts.of([text.encode() for text in texts]))
    assert list(zip(*(counts[name] for name in BASE_COUNTS))) == list(
        map(counted_by_hand, texts)
    )


def test_quality_rules_classify_held_out_documents(tables, examples):
    results = apply_quality_rules(tables[0], fit_quality_rules(*tables)).collect()
    assert (
        np.mean([row.kept == examples[row.doc_id][1] for row in results[1::2]]) >= 0.98
    )


def test_base_rules_handle_edge_case_rows_without_labels(spark, tables):
    repeated_phrase = " ".join("abcdefghijkl")
    boundary_texts = [" ".join(map(str, range(count))) for count in (19, 20)]
    boundary_texts += [
        f"{repeated_phrase} {' '.join(map(str, range(count)))} {repeated_phrase}"
        for count in (55, 56)
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(boundary_texts, 100)]
    forest = fit_quality_rules(tables[0], tables[1].limit(0))
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "n_words", "kept", "labels"
    )
    results = apply_quality_rules(docs_df, forest).collect()

    actual_counts = [tuple(row[name] for name in BASE_COUNTS) for row in results]
    assert actual_counts == [counted_by_hand(text) for _, text in rows]
    assert [row.doc_id for row in results if row.kept] == [101, 103]
    assert apply_quality_rules(make_documents_df(spark, []), forest).collect() == []


def test_monotonic_constraints_hold_despite_contradicting_labels():
    samples = np.random.default_rng(0).random((2000, 3))
    labels = np.sin(9 * samples[:, 0]) + np.sin(9 * samples[:, 1]) + samples[:, 2] > 0.5

    def compute_logit_deltas(constraints: list[int], feature: int) -> np.ndarray:
        grid = np.repeat(samples[:50, None], 40, axis=1)
        grid[:, :, feature] = np.linspace(0, 1, 40)
        forest = fit_forest(samples, labels, constraints, trees=20)
        return np.diff(forest.logits(grid.reshape(-1, 3)).reshape(50, 40))

    assert compute_logit_deltas([0, 0, 0], 0).min() < -0.1
    assert (
        compute_logit_deltas([1, -1, 0], 0).min() >= -1e-12
        and compute_logit_deltas([1, -1, 0], 1).max() <= 1e-12
    )
    assert compute_logit_deltas([1, -1, 0], 0).max() > 0.1


def test_factorisation_machine_logits_match_explicit_pairwise_interactions():
    rng = np.random.default_rng(1)
    model = FactorisationMachine.of(0.3, rng.normal(size=9), rng.normal(size=(4, 9)))
    field = FeatureSets.of(np.array([0, 0, 0, 0, 0]), np.array([2, 5, 5, 6, 8]), 2)
    dense = np.array([[1.5, -2.0], [0.5, 0.0]])
    feature_matrix = np.hstack([dense, [[0.5, 0, 0, 0.5, 0.5, 0, 0.5], [0] * 7]])

    interactions = model.factors.T @ model.factors
    expected = [
        0.3
        + x @ model.weights
        + sum(interactions[i, j] * x[i] * x[j] for i, j in pairs)
        for x, pairs in ((x, combinations(range(9), 2)) for x in feature_matrix)
    ]
    assert model.logits(Rows(dense, [field])) == pytest.approx(expected)


def test_factorisation_machine_learns_xor():
    first, second = np.random.default_rng(2).integers(0, 2, (2, 400))
    features = np.concatenate([first, 2 + second])
    rows = Rows(
        np.empty((400, 0)), [FeatureSets.of(np.tile(np.arange(400), 2), features, 400)]
    )
    model = fit_factorisation_machine(rows, first ^ second, width=4)
    assert ((model.logits(rows) > 0) == first ^ second).all()


def test_classifier_is_accurate_on_held_out_documents_regardless_of_partitioning(
    tables, examples
):
    docs_df, labels_df = tables
    scored_rows = score_quality(
        docs_df, fit_quality_classifier(docs_df, labels_df)
    ).collect()
    refitted_model = fit_quality_classifier(
        docs_df.repartition(5), labels_df.union(labels_df)
    )

    assert (
        np.mean([row.predicted == examples[row.doc_id][1] for row in scored_rows[1::2]])
        >= 0.98
    )
    assert score_quality(docs_df, refitted_model).collect() == scored_rows


def test_classifier_learns_from_metadata_features(spark):
    rng = random.Random(5)
    docs_df, labels_df = make_labelled_documents(
        spark, [(prose(rng, 20), n % 3 % 2) for n in range(300)], "quality"
    )
    docs_df = docs_df.withColumn("links", F.when(F.col("doc_id") % 3 == 1, 1000))
    scored_rows = score_quality(
        docs_df, fit_quality_classifier(docs_df, labels_df, ["links"])
    ).collect()
    assert (
        np.mean([row.predicted == row.doc_id % 3 % 2 for row in scored_rows[1::2]])
        >= 0.98
    )


def test_scores_all_edge_case_rows(spark, tables):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS),
        "score",
        "predicted",
        "labels",
        "features",
    )
    model = fit_quality_classifier(docs_df, tables[1])
    scores = [row.score for row in score_quality(docs_df, model).collect()]
    untrained_model = fit_quality_classifier(make_documents_df(spark, []), tables[1])

    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[0] == scores[1]
    assert {row.score for row in score_quality(docs_df, untrained_model).collect()} == {
        0.5
    }
    assert score_quality(make_documents_df(spark, []), model).collect() == []


def test_training_sample_respects_row_and_byte_limits(tables):
    size = F.octet_length("text")
    assert (
        collect_labelled_sample(*tables, size, max_rows=7, max_bytes=10**9).num_rows
        == 7
    )
    assert (
        6000
        < sum(
            collect_labelled_sample(*tables, size, 100, 10_000)["features"].to_pylist()
        )
        <= 10_000
    )
