"""Tests for toxicity scoring. Abusive terms are invented or randomly added to synthetic text."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_labelled_documents,
    prose,
    with_conflicting_columns,
)
from tickloom.llm import toxicity
from tickloom.llm.sparse import FeatureSets
from tickloom.llm.toxicity import fit_chain, fit_toxicity_chain, score_toxicity

TOXIC_TERM_GROUPS = [
    [],
    [],
    [],
    [],
    ["Idiot", "moron!"],
    ["trash,", "SCUM"],
    ["zorblax", "zorblaxian"],
]


@pytest.fixture(scope="module")
def tables(spark):
    rng, rows = random.Random(3), []
    for doc_id in range(700):
        toxic_terms = TOXIC_TERM_GROUPS[doc_id % 7]
        text = f"{prose(rng, rng.randint(20, 200))} {rng.choice(toxic_terms or [''])}"
        rows.append((text, int(bool(toxic_terms))))
    return make_labelled_documents(spark, rows, "toxic")


@pytest.fixture(scope="module")
def chain(tables):
    return fit_toxicity_chain(*tables)


def test_predicts_category_and_flag_for_held_out_documents(tables, chain):
    held_out_rows = score_toxicity(tables[0], chain).collect()[1::2]

    assert list(chain.links) == ["insult", "contempt", "threat", "toxic"]
    assert all(row.flagged == (row.doc_id % 7 >= 4) for row in held_out_rows)
    assert all((row.p_insult > 0.5) == (row.doc_id % 7 == 4) for row in held_out_rows)
    assert all((row.p_contempt > 0.5) == (row.doc_id % 7 == 5) for row in held_out_rows)
    assert max(row.p_threat for row in held_out_rows) < 0.01


def test_annotated_categories_are_chained_in_given_order(tables):
    docs_df, labels_df = tables
    labels_df = labels_df.withColumn("alien", (F.col("doc_id") % 7 == 6).cast("int"))
    chain = fit_toxicity_chain(docs_df, labels_df, ["alien", "toxic"], cues={})
    scored_rows = score_toxicity(docs_df, chain).collect()

    assert [len(link.chain_weights) for link in chain.links.values()] == [0, 1]
    assert all((row.p_alien > 0.5) == (row.doc_id % 7 == 6) for row in scored_rows)


def test_flags_frequent_stem_but_not_single_or_sparse_occurrences(spark):
    rng = random.Random(4)

    def make_text(occurrences: int, length: int = 100) -> str:
        stem_variants = (f"zorblax{rng.randrange(10**6)}" for _ in range(occurrences))
        return " ".join([prose(rng, length), *stem_variants])

    rows = [
        (make_text(occurrences), int(occurrences > 1))
        for occurrences in (0, 0, 0, 1, 1, 2, 4) * 60
    ]
    chain = fit_toxicity_chain(*make_labelled_documents(spark, rows, "toxic"), cues={})
    held_out_df = make_documents_df(
        spark,
        enumerate(
            [make_text(3), make_text(1), make_text(3, 5000), make_text(30, 5000)]
        ),
    )

    flagged = [row.flagged for row in score_toxicity(held_out_df, chain).collect()]
    assert flagged == [True, False, False, True]


def test_downstream_classifiers_train_on_out_of_fold_predictions(monkeypatch):
    # Each term occurs in only one fold, so it gives no signal to a model trained on the others.
    row_ids = np.arange(600)
    target = row_ids < 30
    terms = FeatureSets.of(row_ids[target], row_ids[target] % 3, 600)
    original_fit_link = toxicity._fit_link
    captured_predictions = []

    def fit_link_spy(terms, upstream_predictions, *args):
        captured_predictions.append(upstream_predictions)
        return original_fit_link(terms, upstream_predictions, *args)

    monkeypatch.setattr(toxicity, "_fit_link", fit_link_spy)
    chain = fit_chain(terms, {"first": target, "second": target}, folds=3)

    assert chain.probabilities(terms)[target, 0].min() > 0.9
    assert captured_predictions[-1][target, 0].max() < 0.1


def test_scores_all_edge_case_rows_without_truncating_long_texts(spark, chain):
    rows = [*enumerate(EDGE_CASE_TEXTS), (0, None), (None, "word " * 200_000 + "idiot")]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "flagged", "p_toxic"
    )
    scored_rows = score_toxicity(docs_df, chain).collect()

    assert [row.flagged for row in scored_rows] == [False] * (len(rows) - 1) + [True]
    assert score_toxicity(make_documents_df(spark, []), chain).collect() == []


def test_flags_nothing_without_labelled_documents(spark, tables):
    chain = fit_toxicity_chain(make_documents_df(spark, []), tables[1])
    assert score_toxicity(tables[0], chain).where("flagged").isEmpty()
