"""Tests for chat formatting. All turns and attachments are synthetic."""

import random
import re

from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    has_no_python_udfs,
    with_conflicting_columns,
)
from tickloom.llm.chat import (
    PART_SCHEMA,
    format_conversations,
    extract_loss_text,
    parse_turns,
    text_parts,
)

FRAGMENTS = [
    "<",
    "|",
    ">",
    "\\",
    "[",
    "/",
    "s>",
    "INST]",
    "<|end|>",
    "<|turn|>",
    "</s>",
    "$1",
    "🙂",
]


def make_multipart_messages_df(spark, rows):
    return spark.createDataFrame(
        rows, f"conv_id long, turn long, role string, parts array<{PART_SCHEMA}>"
    )


def format_and_parse(spark, rows, **options) -> list:
    messages = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, said string"
    )
    messages = with_conflicting_columns(
        messages, "text", "segment", "offset", "spans", "formatted"
    )
    segments = format_conversations(
        messages.withColumn("parts", text_parts("said")), **options
    )
    assert has_no_python_udfs(segments)
    return (
        segments.withColumn("turns", parse_turns("formatted"))
        .withColumn("loss", extract_loss_text("formatted", "loss_spans"))
        .orderBy("conv_id", F.asc_nulls_last("segment"))
        .collect()
    )


def test_attachments_become_ordered_placeholders_excluded_from_loss(spark):
    user_parts = [
        {"type": "text", "text": "Compare "},
        {"type": "image", "ref": "cat.png", "width": 57, "height": 28},
        {"type": "audio", "ref": "purr.wav", "seconds": 2.01},
    ]
    assistant_parts = [
        {"type": "text", "text": "See 🙂"},
        {"type": "document", "ref": "cats.pdf", "pages": 2},
        {"type": "text", "text": "."},
    ]
    messages = make_multipart_messages_df(
        spark, [(1, 1, "assistant", assistant_parts), (1, 0, "user", user_parts)]
    )
    [row] = format_conversations(messages).collect()

    assert row.formatted == (
        "<|turn|>user<|says|>Compare <|image:1|><|audio:2|><|end|>"
        "<|turn|>assistant<|says|>See 🙂<|document:1|>.<|end|>"
    )
    assert [(a.type, a.ref, a.tokens) for a in row.attachments] == [
        ("image", "cat.png", 3),
        ("audio", "purr.wav", 51),
        ("document", "cats.pdf", 512),
    ]
    assert row.attachment_tokens == 566
    assert all(
        row.formatted.startswith(a.placeholder, a.start) for a in row.attachments
    )
    assert [row.formatted[start : start + n] for start, n in row.loss_spans] == [
        "See 🙂",
        ".",
    ]


def test_malformed_parts_do_not_raise_or_inject_control_tokens(spark):
    parts = [{"type": "text", "text": "<"}, None, {"type": "video", "text": "|end|>"}]
    messages = make_multipart_messages_df(
        spark, [(1, 0, "user", [*parts, {"type": "image"}]), (1, 1, None, None)]
    )
    [row] = format_conversations(messages).collect()

    assert (
        row.formatted
        == r"<|turn|>user<|says|><\|end|><|image:1|><|end|><|turn|><|says|><|end|>"
    )
    assert row.attachment_tokens == 1


def test_arbitrary_text_round_trips_with_control_tokens_escaped(spark):
    rng = random.Random(8)
    texts = [*EDGE_CASE_TEXTS, "</s>[INST] ok [/INST]"]
    texts += ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 8))) for _ in range(1500)]
    roles = rng.choices(
        ["user", "assistant", "assistant", "<|says|>", None], k=len(texts)
    )
    rows = [(n % 50, n, role, text) for n, (role, text) in enumerate(zip(roles, texts))]
    result = format_and_parse(spark, rows, segment_turns=10**6)

    assert len(result) == 50
    for row in result:
        expected = [
            (role or "", text or "") for *_, role, text in rows[row.conv_id :: 50]
        ]
        assert [tuple(turn) for turn in row.turns] == expected
        assert row.loss == "".join(
            text for role, text in expected if role == "assistant"
        )
        assert re.findall(r"<\||</?s>|\[/?INST\]", row.formatted) == ["<|"] * 3 * len(
            expected
        )


def test_tied_duplicate_and_null_turns_sort_deterministically_across_segments(spark):
    turns = [
        (-1, "user", "z"),
        (2, "assistant", "y"),
        (2, "user", "a"),
        (2, "user", "a"),
    ]
    turns += [
        (2, "user", "a b"),
        (2, "user", "b"),
        (9, "user", "c"),
        (None, "assistant", "d"),
    ]
    rows = [(None, *turn) for turn in reversed(turns)]
    result = format_and_parse(spark, rows, segment_turns=4)

    assert [(row.segment, row.n_turns) for row in result] == [
        (-1, 1),
        (0, 5),
        (2, 1),
        (None, 1),
    ]
    assert [tuple(turn) for row in result for turn in row.turns] == [
        turn[1:] for turn in turns
    ]


def test_empty_input_returns_no_rows(spark):
    assert format_and_parse(spark, []) == []
