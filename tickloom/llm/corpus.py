"""Corpus table reader and column expressions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def to_utf8_bytes(text: Column | str = "text") -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def document_join_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return F.concat_ws(
        ":", F.col("doc_id").cast("string"), F.hex(F.xxhash64(null_to_empty("text")))
    )


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: list[str]
) -> DataFrame:
    """Add struct fields as top-level columns, replacing any columns with the same names."""
    return df.withColumns({name: struct_col[name] for name in field_names})
