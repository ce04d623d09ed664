"""Tests that size does not affect JSON validity. Inputs are synthetic; some are intentionally invalid."""

from tests.builders import make_frame_json, make_frame_rows, to_dataframe
from tests.compare import to_sorted_tuples
from tickloom.operators.frames import classify_frames
from tickloom.schemas import CANDLE_MESSAGES_SCHEMA, FEED_FRAMES_SCHEMA

LONG_KEY = f'"{"k" * 60_000}": 1'
VALID_MEMBERS = [
    LONG_KEY,
    f'"x": {"7" * 1100}',
    f'"x": {"[" * 1100}{"]" * 1100}',
    f'"x": {'{"a": [' * 50_000}"]}}"{"]}" * 50_000}',
]
INVALID_MEMBERS = [
    f"{LONG_KEY}, {LONG_KEY}",
    f'{LONG_KEY}, "x": NaN',
    f'"x": 0{"7" * 1100}',
    f'"x": {"[" * 1100}{"]" * 1099}',
    f'"x": {"[" * 1100}1,{"]" * 1100}',
]


def append_json_member(text: str, member: str) -> str:
    return f"{text[:-1]}, {member}}}"


def classify_frame_texts(spark, texts: list[str], *columns: str) -> list[tuple]:
    classified_df = classify_frames(
        to_dataframe(spark, FEED_FRAMES_SCHEMA, make_frame_rows(*texts))
    )
    return [
        row[1:] for row in to_sorted_tuples(classified_df.select("frame_id", *columns))
    ]


def test_oversized_extra_member_does_not_invalidate_frame(spark):
    texts = [
        append_json_member(make_frame_json(), member)
        for member in VALID_MEMBERS + INVALID_MEMBERS
    ]
    texts += [
        "[" * 5000 + "]" * 5000,
        append_json_member(make_frame_json(), LONG_KEY) + "x",
    ]
    statuses = [status for (status,) in classify_frame_texts(spark, texts, "status")]
    assert statuses == ["trade"] * len(VALID_MEMBERS) + ["error"] * len(
        INVALID_MEMBERS
    ) + ["ignored", "error"]


def test_parses_numeric_field_with_thousands_of_digits(spark):
    numbers = [
        f"{2**63 - 1}.{'9' * 2000}",
        f"12{'0' * 2000}e-2000",
        f"0.{'9' * 2000}",
        "9" * 2000,
    ]
    texts = [
        make_frame_json().replace('"a": 1', f'"a": {number}') for number in numbers
    ]
    assert classify_frame_texts(spark, texts, "agg_trade_id", "bad_key") == [
        (2**63 - 1, None),
        (12, None),
        (0, None),
        (None, "a"),
    ]
