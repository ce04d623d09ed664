"""Corpus jobs, each applying one operator with production settings to a directory of tables."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.boosted_trees import Forest
from tickloom.llm.bpe import encode_documents, load_vocabulary
from tickloom.llm.corpus import read_corpus_table
from tickloom.llm.jaccard_join import jaccard_groups
from tickloom.llm.mixing import schedule_sources, tempered_mixture
from tickloom.llm.quality_classifier import (
    QualityClassifier,
    fit_quality_classifier,
    score_quality,
)
from tickloom.llm.quality_rules import (
    BASE_COUNTS,
    apply_quality_rules,
    fit_quality_rules,
)
from tickloom.llm.toxicity import fit_toxicity_chain, score_toxicity
from tickloom.llm.training import is_held_out
from tickloom.llm.warc import read_archive, write_archive
from tickloom.session import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def _split_words_sql(text_expr: str) -> str:
    return f"regexp_extract_all({text_expr}, '{_WORD_PATTERN}') AS words"


def train_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Fit the quality classifier on the training split.

    Length is the only metadata feature. Language and source are excluded because the model would
    learn to score a document's origin instead of its text.
    """
    return fit_quality_classifier(
        *_read_training_tables(spark, data_dir), metadata=["n_chars"]
    )


def train_quality_rules(spark: SparkSession, data_dir: str) -> Forest:
    """Fit the boosted trees for the quality rules on the training split."""
    return fit_quality_rules(*_read_training_tables(spark, data_dir))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise each document and return its token count and digests of its ids and decoded text."""
    vocabulary = load_vocabulary(spark, TOKENIZER_FILE)
    encoded = encode_documents(
        _read_documents(spark, data_dir), vocabulary, decode=True
    )
    token_ids_csv = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(token_ids_csv, 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
        "shared_bytes",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose 4-word shingles have a Jaccard similarity of at least 0.85."""
    return jaccard_groups(_read_documents(spark, data_dir), width=4, threshold=0.85)


SIMILAR_DOCUMENTS_SQL = f"""
WITH RECURSIVE shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[n:n + 3], ' ')
                                    FOR n IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM (SELECT doc_id, {_split_words_sql(f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')")}
          FROM documents)
    WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
links AS MATERIALIZED (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY 1, 2)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 85 * (x.n + y.n - common)),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, n AS n_shingles, min(other) AS component_id,
       (SELECT count(*) FROM links WHERE a = doc_id AND b <> a) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY 1, 2
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability per toxicity category and flag toxic documents."""
    docs, labels = _read_training_tables(spark, data_dir)
    scored = score_toxicity(
        docs.select("doc_id", "text"), fit_toxicity_chain(docs, labels)
    )
    return scored.drop("text").withColumn("held_out", is_held_out())


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the base rules and boosted trees."""
    forest = train_quality_rules(spark, data_dir)
    scored = apply_quality_rules(_read_documents(spark, data_dir), forest)
    return scored.select("doc_id", *BASE_COUNTS, "base_failed", "kept", "rule_score")


# SQL equivalent of the ``quality_verdicts`` columns that do not depend on the model.
BASE_QUALITY_COUNTS_SQL = f"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, {_split_words_sql("body")},
           [x FOR x IN string_split(body, chr(10)) IF regexp_matches(x, '{_WORD_PATTERN}')] AS lines
    FROM documents),
repeats AS (
    SELECT doc_id, unnest(range(w.n, w.n + 8)) AS place
    FROM (SELECT doc_id, unnest([{{'n': n, 'run': words[n:n + 7]}}
                                 FOR n IN range(1, len(words) - 6)]) AS w FROM split)
    QUALIFY count(*) OVER (PARTITION BY doc_id, w.run) > 1)
SELECT doc_id, len(words) AS n_words, length(array_to_string(words, '')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split
LEFT JOIN (SELECT doc_id, count(DISTINCT place) AS covered FROM repeats GROUP BY 1) USING (doc_id)
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag those held out from training."""
    scored = score_quality(
        _read_documents(spark, data_dir), train_quality_classifier(spark, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in a training order that downweights the largest sources."""
    docs = _read_documents(spark, data_dir).select("doc_id", "source")
    return schedule_sources(docs, tempered_mixture(docs))


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads and return the record metadata."""
    output = output or new_scratch_path(spark, "warc")
    write_archive(read_corpus_table(spark, data_dir, "pages"), output)
    return read_archive(spark, output, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _read_training_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    labels = read_corpus_table(spark, data_dir, "labels")
    return _read_documents(spark, data_dir), labels.where(~is_held_out())
