import hashlib
import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    junk,
    prose,
    with_conflicting_columns,
)
from tickloom.session import materialize_as_parquet

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "score",
    "predicted",
    "kept",
    "n_words",
    "slot",
    "in_mix",
    "whole",
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    """Write prose (ids 0-199), low-quality text (200-259), duplicates (260-279) and edge cases."""
    rng = random.Random(11)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        prose(rng, 30_000),
        *(prose(rng, rng.randint(100, 900)) for _ in range(199)),
    ]
    texts += [junk(rng, rng.randint(30, 900)) for _ in range(60)]
    texts += [
        replace_random_words(rng, text, n % 2) for n, text in enumerate(texts[:20])
    ] + EDGE_CASE_TEXTS
    sources = ["hot", "hot", "hot", "a", "b", "c", "d", None]
    rows = [
        (n, text, None, sources[n % 8], len(text or "")) for n, text in enumerate(texts)
    ]
    rows += [rows[30], (None, prose(rng, 300), None, None, None)]
    spark.createDataFrame(rows, SCHEMA).coalesce(2).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = spark.createDataFrame(
        [(n, int(n < 200)) for n in range(260)], ["doc_id", "quality"]
    )
    labels.coalesce(1).write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_processes_full_output_of_previous_stage(spark, data_dir):
    docs = with_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet"), *CONFLICTING_COLUMNS
    )
    results = [docs.collect()]
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize_as_parquet(stage(spark, docs, data_dir))
        results.append(docs.collect())
    raw, classified, rule_filtered, deduplicated, mixed, encoded = results

    def count_ids(rows: list) -> Counter:
        return Counter(row.doc_id for row in rows)

    assert (
        set(raw)
        > set(classified)
        >= set(rule_filtered)
        > set(deduplicated)
        > set(mixed)
    )
    assert count_ids(classified).keys().isdisjoint(range(200, 260))
    assert count_ids(rule_filtered) == Counter(
        [*range(200), *range(260, 280), 30, None]
    )
    assert count_ids(deduplicated) == Counter([*range(200), None])
    assert 40 <= sum(row.source == "hot" for row in mixed) <= 56
    assert {row.doc_id: row.decoded_sha256 for row in encoded} == {
        row.doc_id: hashlib.sha256(row.text.encode()).hexdigest() for row in mixed
    }


def test_empty_input_returns_no_rows(spark, data_dir, folder):
    for name in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{data_dir}/{name}").limit(0).write.parquet(
            f"{folder}/{name}"
        )
    assert corpus_pipeline.run(spark, folder).collect() == []
