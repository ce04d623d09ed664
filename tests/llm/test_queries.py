"""Tests that run the corpus jobs against the recorded tables."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tickloom.llm import queries
from tickloom.llm.corpus import read_corpus_table


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(data_dir) / "documents.parquet")).create_view(
            "documents"
        )
        return pa.table(connection.sql(sql))


def test_similar_documents_match_reference_sql(spark, recorded):
    expected = run_duckdb_query(recorded, queries.SIMILAR_DOCUMENTS_SQL)
    assert_same_rows(queries.similar_documents(spark, recorded), expected)


def test_quality_counts_match_reference_sql(spark, recorded):
    expected = run_duckdb_query(recorded, queries.BASE_QUALITY_COUNTS_SQL)
    verdicts_df = queries.quality_verdicts(spark, recorded)
    assert_same_rows(verdicts_df.select(*expected.column_names), expected)


def test_decoded_token_digests_match_original_text_digests(spark, recorded):
    decoded_df = queries.token_digests(spark, recorded).select(
        "doc_id", "decoded_sha256"
    )
    assert_same_rows(
        decoded_df,
        run_duckdb_query(recorded, "SELECT doc_id, sha256(text) FROM documents"),
    )


@pytest.mark.parametrize(
    "job, verdict, label, least",
    [
        (queries.quality_scores, "predicted", "quality", 0.97),
        (queries.toxicity_scores, "flagged", "toxic", 0.92),
    ],
)
def test_held_out_accuracy(spark, recorded, job, verdict, label, least):
    labels_df = read_corpus_table(spark, recorded, "labels")
    held_out_df = job(spark, recorded).where("held_out").join(labels_df, "doc_id")
    is_correct = F.col(verdict).cast("int") == F.col(label)
    assert held_out_df.agg(F.avg(is_correct.cast("int"))).first()[0] >= least


@pytest.mark.parametrize(
    "job, table",
    [(queries.source_schedule, "documents"), (queries.archived_pages, "pages")],
)
def test_each_input_row_appears_exactly_once(spark, recorded, job, table):
    input_df = read_corpus_table(spark, recorded, table)
    assert_same_rows(
        job(spark, recorded).select(input_df.columns[0]),
        input_df.select(input_df.columns[0]),
    )
