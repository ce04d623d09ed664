"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = [
    "ba",
    "den",
    "é",
    "fo",
    "gri",
    "ka",
    "lu",
    "mor",
    "ñi",
    "pe",
    "sto",
    "tü",
    "vin",
    "za",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One TWO three",
    "one two three",
    "ÉCOLE école\u00a0nbsp\u2028separator\u3000wide \x00 nul",
    "emoji 🙂🙂 and 日本語のテキスト",
    "line\nline\n\nline\r\n line",
    "x" * 70_000,
]


def words(source: random.Random, count: int) -> list[str]:
    return [
        "".join(source.choices(SYLLABLES, k=source.randint(1, 4))) for _ in range(count)
    ]


def prose(source: random.Random, count: int) -> str:
    """Generate about ``count`` words of text with punctuation and line breaks."""
    separators = source.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=count)
    return "".join(
        word + sep for word, sep in zip(words(source, count), separators)
    ).strip()


def replace_random_words(source: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    parts = text.split(" ")
    for index in source.sample(range(len(parts)), num_edits):
        parts[index] = f"edit{source.randrange(10**6)}"
    return " ".join(parts)


def junk(source: random.Random, count: int) -> str:
    """Generate low-quality text: all caps, excess symbols, a navigation menu or repeated words."""
    base_words = words(source, count)
    return source.choice(
        [
            " ".join(f"{word.upper()}!!" for word in base_words),
            " ".join(word + source.choice("#*$%&") * 3 for word in base_words),
            " | ".join(base_words),
            " ".join(word for word in base_words[: count // 5] for _ in range(5)),
        ]
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def make_labelled_documents(
    spark: SparkSession, rows: list[tuple], label_col: str
) -> tuple[DataFrame, DataFrame]:
    """Build document and label DataFrames from (text, label) pairs, labelling only even ids."""
    labels = [(n, label) for n, (_, label) in enumerate(rows) if n % 2 == 0]
    return (
        make_documents_df(spark, ((n, text) for n, (text, _) in enumerate(rows))),
        spark.createDataFrame(
            [*labels, (1, None), (None, 1)], f"doc_id long, {label_col} int"
        ),
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's own columns."""
    return df.withColumns({name: F.lit("clash") for name in names})


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def has_no_python_udfs(df: DataFrame) -> bool:
    return not any(
        node in get_physical_plan(df) for node in ("Python", "Pandas", "Arrow")
    )
