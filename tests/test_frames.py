"""Tests for feed frame classification. All frames are synthetic, some deliberately malformed."""

from random import Random

from tests.brute_force import expected_frame_status
from tests.builders import (
    MISSING,
    make_frame_json,
    make_frame_rows,
    millis,
    to_dataframe,
    trade,
    write_tables,
)
from tests.compare import records, to_sorted_tuples
from tickloom.operators.frames import accepted_trades, classify_frames, select_symbols
from tickloom.plans import feed
from tickloom.schemas import FEED_FRAMES_SCHEMA, RAW_TRADES_SCHEMA, TRADE_SCHEMA

BASE_FRAME = make_frame_json()


def with_id(number: str) -> str:
    return BASE_FRAME.replace('"a": 1', f'"a": {number}')


TRADE_FRAMES = [
    BASE_FRAME,
    f" \n{BASE_FRAME}\r\n\t",
    BASE_FRAME.replace("aggTrade", "agg\\u0054rade").replace('"s"', '"\\u0073"'),
    make_frame_json(M=False, extra={"T": [1, {"e": 2}]}),
    make_frame_json(note="x" * 100_000),
    make_frame_json(s=""),
    make_frame_json(T=-1),
    *(
        make_frame_json(p=price)
        for price in ("1", "+1.", "-.5", "1E-3", "007", "1e-999")
    ),
]
IGNORED_FRAMES = [
    *("{}", "[]", "null", "true", "7", '"pong"', '{"result":null,"id":1}'),
    *(
        f"[{BASE_FRAME}]",
        f'{{"data":{BASE_FRAME}}}',
        make_frame_json(e="kline", T=MISSING),
    ),
    *(
        make_frame_json(e=event_type)
        for event_type in (MISSING, None, 7, "aggtrade", "aggTrade ", ["aggTrade"])
    ),
]
INVALID_FRAMES = [
    *(
        None,
        "",
        " ",
        "{",
        "pong",
        "1,2",
        "NaN",
        "01",
        "{'e':1}",
        '{"e":1,}',
        '["a\tb"]',
    ),
    *(
        BASE_FRAME[:-1],
        BASE_FRAME + "x",
        BASE_FRAME + "]",
        BASE_FRAME + "}",
        BASE_FRAME + ",1]",
        BASE_FRAME + BASE_FRAME,
        BASE_FRAME + "//",
    ),
    *('{"m":true,' + BASE_FRAME[1:], BASE_FRAME[:-1] + ',"m":true}', '{"id":1,"id":1}'),
]
BAD_KEY_BY_FRAME = {
    make_frame_json(E=None, T=MISSING): "E",
    make_frame_json(s=404): "s",
    make_frame_json(s={"name": "A"}): "s",
    **{with_id(n): "a" for n in ('"1"', "true", "[1]", "1e19", "1e999", str(2**63))},
    **{
        with_id(n): "a"
        for n in (str(-(2**63) - 1), "9.223372036854775808e18", "1" + "0" * 40)
    },
    **{
        make_frame_json(p=p): "p"
        for p in (100.0, "", " 1", "1\n", "1,5", "1.5abc", "0x10", "1d", "١")
    },
    **{
        make_frame_json(q=q): "q"
        for q in ("nan", "inf", "-Infinity", "1e999", ".", "1e")
    },
    make_frame_json(f=MISSING): "f",
    make_frame_json(l=MISSING, L=12): "l",
    make_frame_json(T="1"): "T",
    **{make_frame_json(m=m): "m" for m in (None, 1, "true")},
}


def test_classifies_frames_as_trade_ignored_or_error(spark):
    expected = {
        **dict.fromkeys(TRADE_FRAMES, ("trade", None)),
        **dict.fromkeys(IGNORED_FRAMES, ("ignored", None)),
        **dict.fromkeys(INVALID_FRAMES, ("error", None)),
        **{frame: ("error", key) for frame, key in BAD_KEY_BY_FRAME.items()},
    }
    classified_df = classify_frames(
        to_dataframe(spark, FEED_FRAMES_SCHEMA, make_frame_rows(*expected))
    )

    statuses = to_sorted_tuples(classified_df.select("frame_id", "status", "bad_key"))
    assert {frame: row[1:] for frame, row in zip(expected, statuses)} == expected


def generate_corrupted_frames(count: int) -> list[str]:
    rng, frames = Random(4), []
    fragments = [
        *' \n\\"{}[],:.-+019eE',
        "",
        "true",
        "null",
        "雾",
        '"m":true,',
        ',"x":{}',
        "\\u0041",
    ]
    for _ in range(count):
        frame = rng.choice([BASE_FRAME, make_frame_json(M=True).replace(" ", "")])
        for _ in range(rng.choice([1, 1, 2])):
            position = rng.randrange(len(frame) + 1)
            frame = (
                frame[:position]
                + rng.choice(fragments)
                + frame[position + rng.choice([0, 1, 4]) :]
            )
        frames.append(frame)
    return frames


def test_corrupted_frame_statuses_match_reference_parser(spark):
    frames = generate_corrupted_frames(5000)
    classified_df = classify_frames(
        to_dataframe(spark, FEED_FRAMES_SCHEMA, make_frame_rows(*frames))
    )

    statuses = [
        row[1:]
        for row in to_sorted_tuples(
            classified_df.select("frame_id", "status", "bad_key")
        )
    ]
    assert dict(zip(frames, statuses)) == {
        frame: expected_frame_status(frame) for frame in frames
    }


def test_maps_json_keys_to_trade_columns(spark):
    frame = make_frame_json(M=False, s=" aäa ")
    accepted_df = accepted_trades(
        classify_frames(to_dataframe(spark, FEED_FRAMES_SCHEMA, make_frame_rows(frame)))
    )

    assert to_sorted_tuples(accepted_df.select(*TRADE_SCHEMA.names)) == [
        ("aggTrade", millis(1) + 5, " aäa ", 1, 100.0, 2.0, 10, 12, millis(1), True)
    ]


def test_ids_preserve_64_bit_precision_and_truncate_fractions(spark):
    ids = {"1.9": 1, "-1.9": -1, "2e3": 2000, "-0": 0, f"{2**62 + 1}.5": 2**62 + 1}
    ids |= {str(limit): limit for limit in (2**63 - 1, -(2**63))}
    classified_df = classify_frames(
        to_dataframe(spark, FEED_FRAMES_SCHEMA, make_frame_rows(*map(with_id, ids)))
    )

    assert to_sorted_tuples(classified_df.select("frame_id", "agg_trade_id")) == list(
        enumerate(ids.values(), 1)
    )


def test_rejects_table_contains_only_unmodified_error_frames(spark, folder):
    frames = [BASE_FRAME, "{}", " {\n", None, make_frame_json(q="abc")]
    feed.classify_frames(
        spark, write_tables(folder, feed_frames=make_frame_rows(*frames)), folder
    )

    rejected_df = spark.read.parquet(f"{folder}/rejected_frames").select(
        "frame_id", "frame", "bad_key"
    )
    assert to_sorted_tuples(rejected_df) == [
        (3, frames[2], None),
        (4, None, None),
        (5, frames[4], "q"),
    ]


def test_symbol_filter_is_case_insensitive(spark):
    rows = [
        trade(1, 0, 1.0, symbol=symbol)
        for symbol in ("AAAUSD", "aaausd", "AAAUSD ", None)
    ]
    selected_df = select_symbols(
        to_dataframe(spark, RAW_TRADES_SCHEMA, rows), ["AaaUsd"]
    )

    assert sorted(row["symbol"] for row in records(selected_df)) == ["AAAUSD", "aaausd"]
