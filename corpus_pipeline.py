"""Corpus pipeline: quality filtering, near-duplicate removal, source mixing and tokenization.

Each stage takes the session, the previous stage's output and the data directory. Both quality
models are trained on the labelled documents in that directory, which still include negative
examples, and are then applied to the stage's input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.bpe import encode_documents, load_vocabulary
from tickloom.llm.corpus import read_corpus_table
from tickloom.llm.jaccard_join import drop_near_duplicates
from tickloom.llm.mixing import mix_sources, tempered_mixture
from tickloom.llm.quality_classifier import score_quality
from tickloom.llm.quality_rules import apply_quality_rules
from tickloom.llm.queries import (
    TOKENIZER_FILE,
    train_quality_classifier,
    train_quality_rules,
)
from tickloom.session import materialize_as_parquet


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter to rows accepted by the factorisation machine, treating null text as empty."""
    model = train_quality_classifier(spark, sf_dir)
    scored_df = score_quality(
        _select_with_row_struct(docs, "text", *model.metadata), model
    )
    return scored_df.where(F.col("predicted") == 1).select("row.*")


def enforce_quality_rules(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter to rows that pass the base rules and the boosted trees; empty texts are dropped."""
    model = train_quality_rules(spark, sf_dir)
    scored_df = apply_quality_rules(_select_with_row_struct(docs, "text"), model)
    return scored_df.where("kept").select("row.*")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample sources that exceed their mixture weight and return rows in training order."""
    return mix_sources(docs, tempered_mixture(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count and the SHA-256 of its decoded text."""
    vocabulary = load_vocabulary(spark, TOKENIZER_FILE)
    return encode_documents(docs, vocabulary, decode=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        F.sha2("text", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", enforce_quality_rules),
    ("near_duplicates", deduplicate),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing intermediate Parquet to the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus all columns as a ``row`` struct that operators won't overwrite."""
    return docs.select(*columns, F.struct("*").alias("row"))
