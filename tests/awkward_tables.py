"""Small synthetic tables that cover the edge cases the schemas allow.

The tables are heavily skewed towards a single symbol, timestamp, trade id or duplicate row. Time
series cross day and block boundaries, and some text and binary values are deliberately malformed.
"""

import math
from random import Random

from tests import brute_force
from tests.builders import (
    INF,
    MISSING,
    NAN,
    candle,
    make_frame_json,
    make_log_rows,
    make_message_json,
    micros,
    millis,
    sample,
    trade,
)
from tickloom.functions import health
from tickloom.schemas import CANDLE_DOUBLE_COLUMNS, TRADE_SCHEMA

DAY = 86_400
SYMBOLS = ["HOT", "hot", "HOT ", "", "ÄÖ雾", "😀", "ｚ", "O'\"; --", "L" * 150]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    trades = _generate_trades(rng)
    tables = {
        "raw_trades": trades,
        "trade_payloads": _generate_payloads(rng, trades),
        "feed_frames": _generate_frames(rng),
        "stored_candles": _generate_candles(rng),
        "candle_messages": _generate_messages(rng),
        "panel_requests": _generate_requests(rng),
        "subscriptions": [
            {"subscription_id": i, "stream_name": name}
            for i, name in enumerate(
                [
                    "hot@aggTrade",
                    "hot@aggTrade",
                    "äö雾@aggTrade",
                    "😀@aggtrade",
                    "",
                    None,
                ]
            )
        ],
        "metric_scrapes": _generate_scrapes(rng),
        "metric_samples": _generate_samples(rng),
        "connection_events": _generate_events(rng),
        "flush_log": _generate_flushes(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _random_symbol(rng: Random) -> str:
    return "HOT" if rng.random() < 0.4 else rng.choice(SYMBOLS)


def _generate_trades(rng: Random) -> list[dict]:
    prices, rows = dict.fromkeys(SYMBOLS, 100.0), []
    for i in range(3000):
        symbol = _random_symbol(rng)
        arrival_time = DAY - 900 + i // 2 * 1.25
        prices[symbol] = round(prices[symbol] * math.exp(rng.gauss(0, 0.002)), 2)
        event_time = arrival_time - rng.choice([0, 0, 0, 0, 0, 1.25, 5, 10, 45, 700])
        row = trade(
            i * 37 - 5000,
            event_time,
            prices[symbol] * rng.choice([1] * 60 + [1.5, 40, 0.01]),
            rng.choice([0.25, 0.5, 1.0, 1.0, 3.0, 8.0, 0.0, -1.0]),
            symbol=symbol,
            agg_trade_id=rng.choice([i, i, i, rng.randrange(-3, 60), 7]),
            appended_at=micros(arrival_time),
            first_trade_id=rng.choice([10, 10, 0, -1, 13]),
            buyer_is_market_maker=rng.random() < 0.5,
        )
        if rng.random() < 0.15:
            row["trade_time"] = millis(DAY - 400)
        if rng.random() < 0.1:
            row[rng.choice(TRADE_SCHEMA.names)] = None
        if rng.random() < 0.03:
            row[rng.choice(["price", "quantity"])] = rng.choice(
                [NAN, INF, -INF, 0.0, -2.0]
            )
        if rng.random() < 0.02:
            row["trade_time"] = rng.choice([0, -1, 10**12 - 1, 10**13, 2**63 - 1])
        rows.append(row)
    return rows


def _generate_payloads(rng: Random, trades: list[dict]) -> list[dict]:
    valid_payloads = [
        brute_force.encode(row) for row in trades if None not in row.values()
    ]
    fuzzed_payloads = (
        rng.choice(
            [payload] * 20
            + [None, b"", payload[:-1], payload[:13], payload + b"\x58\x01"]
        )
        for payload in valid_payloads
    )
    return make_log_rows("payload", *fuzzed_payloads)


def _generate_frames(rng: Random) -> list[dict]:
    mutations = [
        {"e": "kline"},
        {"T": MISSING},
        {"p": 1.5},
        {"q": "nan"},
        {"a": 1.9},
        {"m": None},
    ]
    mutations += [
        {"T": 5},
        {"q": "0"},
        {"E": 2**63},
        {"s": 4, "l": "1"},
        {"p": "-1E+2"},
    ]
    rows = []
    for i in range(900):
        text = make_frame_json(
            DAY - 200 + i / 2 - rng.choice([0] * 8 + [3, 60]),
            **{"s": _random_symbol(rng), "p": str(rng.randrange(90, 110))}
            | rng.choice([{}] * 30 + mutations),
        )
        malformed = [
            None,
            "",
            text[:-9],
            f"[{text}]",
            text + "x",
            '{"e":1,' + text[1:],
            "null",
        ]
        rows.append(
            {
                "frame_id": i * 3,
                "instance": rng.choice(["busy", "busy", "quiet", "unheard of"]),
                "received_at": micros(DAY - 200 + i // 4 * 2),
                "frame": rng.choice([text] * 40 + malformed),
            }
        )
    return rows


def _generate_candles(rng: Random) -> list[dict]:
    window_starts = [
        day * DAY + step * 10 for day in (1, 2.25, 5, 6) for step in range(-60, 60)
    ]
    prices, rows = dict.fromkeys(SYMBOLS, 50.0), []
    for start in window_starts:
        factors = [rng.gauss(0, 0.002), rng.gauss(0, 0.002)]
        for i, symbol in enumerate(SYMBOLS):
            open_price = prices[symbol]
            close_price = round(
                open_price * math.exp(factors[i % 2] + rng.gauss(0, 0.0014)), 1
            )
            prices[symbol] = close_price
            row = candle(start, close_price, symbol=symbol, open=open_price)
            row |= {
                "high": max(open_price, close_price),
                "low": min(open_price, close_price),
            }
            row |= {
                "volume": rng.choice([0.0, 0.5, 2.0]),
                "trade_count": rng.randrange(9),
            }
            if rng.random() < 0.03:
                row[rng.choice(CANDLE_DOUBLE_COLUMNS)] = rng.choice(
                    [NAN, INF, 0.0, -1.0]
                )
            if rng.random() < 0.01:
                row["window_start"] += 1_234_567
            if symbol == "HOT" or rng.random() < 0.6:
                rows.append(row)
    rows += [candle(start, 3.0, symbol="FLAT") for start in window_starts[::2]]
    rows += [candle(DAY + 60 * n, 2.0**n, symbol="DOUBLING") for n in range(-10, 10)]
    return [*rows, candle(0, symbol="LONELY")]


def _generate_messages(rng: Random) -> list[dict]:
    mutations = [
        {"vwap": None},
        {"low": MISSING},
        {"trade_count": "4"},
        {"trade_count": 2.75},
    ]
    mutations += [
        {"window_end": "2023-02-29 00:00:00"},
        {"window_start": "x"},
        {"volume": 8},
    ]
    messages = []
    for _ in range(700):
        start = rng.choice(
            [DAY, rng.choice([1, 3]) * DAY + rng.randrange(-20, 20) * 10]
        )
        text = make_message_json(
            start,
            float(rng.randrange(1, 5)),
            **{"symbol": _random_symbol(rng), "volume": rng.choice([0.0, 1.0, 2.0])}
            | rng.choice([{}] * 30 + mutations),
        )
        messages.append(
            rng.choice([text] * 40 + [None, "", text[:-1], f"[{text}]", text * 2])
        )
    return make_log_rows(
        "message", *messages, make_message_json(DAY, 3.0, symbol="FLAT")
    )


def _generate_requests(rng: Random) -> list[dict]:
    timestamps = [
        micros(day * DAY + s) for day in (1, 2.25, 6) for s in (-300, 0, 5, 290, 3600)
    ]
    return [
        {
            "request_id": i,
            "requested_at": rng.choice(timestamps),
            "symbol": rng.choice([_random_symbol(rng)] * 8 + [None, "UNKNOWN"]),
            "range_from": rng.choice([None, None, 0, rng.choice(timestamps)]),
            "range_to": rng.choice(
                [None, micros(50_000 * DAY), rng.choice(timestamps)]
            ),
            "max_points": rng.choice([None, 0, -5, 1, 7, 360, 2**31 - 1]),
        }
        for i in range(150)
    ]


def _generate_scrapes(rng: Random) -> list[dict]:
    valid_lines = [
        "# note\r",
        "",
        "up 1",
        "up 2",
        "UP -1.5e3",
        "9 NaN",
        "a_b +Inf",
        "a_b -Inf",
    ]
    valid_lines += ['h{le="1"} 4', 'h{le="1.0"} 5', 'h{le="+Inf"} 6', "h .5"]
    malformed_lines = ["up  1", "up 1\r", 'h{le="NaN"} 1', "up", " ", "é 1", "up inf"]
    rows = []
    for i in range(120):
        body = "".join(
            f"{rng.choice(valid_lines * 12 + malformed_lines)}\n" for _ in range(9)
        )
        rows.append(
            {
                "scrape_id": i,
                "job_name": rng.choice(["producer", "consumer"]),
                "instance": "one",
                "scraped_at": micros(DAY - 300 + 5 * i),
                "body": rng.choice([body] * 12 + [None, "", body[:-1]]),
            }
        )
    return rows


def _generate_samples(rng: Random) -> list[dict]:
    counters = [
        *health.MESSAGE_COUNTERS,
        health.COMMITTED,
        health.RECONNECTS,
        health.FLUSH_ERRORS,
    ]
    series = [
        (name, None) for name in (*counters, health.FLUSH_COUNT, health.FLUSH_SUM)
    ]
    series += [(health.FLUSH_BUCKET, le) for le in (0.01, 0.1, 1.0, INF, NAN, 0.0)]
    rows = []
    for instance, jitter in (("steady", 0), ("shaky", 2.4)):
        totals = dict.fromkeys(series, 0.0)
        for tick in [*range(-420, -350), *range(-60, 40 if jitter else 50)]:
            if rng.random() < 0.05:
                continue
            seconds, restarted = (
                DAY + 5 * tick + rng.random() * jitter,
                rng.random() < 0.03,
            )
            totals = {
                s: (not restarted) * n + rng.choice([0, 0, 2])
                for s, n in totals.items()
            }
            gauges = {
                (health.CONNECTED, None): rng.choice([1.0] * 8 + [0.0, 0.5]),
                (health.CONSUMER_MEMORY, None): 5e7 + 4096 * (tick + rng.randrange(9)),
            }
            for (metric, le), value in (totals | gauges).items():
                value = rng.choice([value] * 40 + [None, NAN, INF])
                rows += [
                    sample(seconds, value, metric, instance=instance, le=le)
                ] * rng.choice([1] * 9 + [2])
    return rows + [rows[len(rows) // 3]] * 1000


def _generate_events(rng: Random) -> list[dict]:
    rows = [
        {
            "event_id": i * 11,
            "instance": rng.choice(["busy", "busy", "busy", "quiet"]),
            "run_id": i // 120,
            "ts": micros(DAY - 180 + (i + rng.randrange(-4, 4)) // 3 * 2),
            "kind": rng.choice(["open", "close", "error"] * 3 + ["OPEN", "pong", None]),
            "reason": None,
        }
        for i in range(400)
    ]
    return rows + rng.choices(rows, k=30) + [rows[200]] * 200


def _generate_flushes(rng: Random) -> list[dict]:
    rows = [
        {
            "batch_id": i * 5,
            "instance": rng.choice(["busy", "busy", "busy", "quiet"]),
            "run_id": i // 200,
            "ts": micros(DAY - 5000 + 20 * i),
            "consumed": rng.choice([None, 0, 3, 500]),
            "parse_errors": rng.choice([None, 0, 0, 2]),
            "rows_committed": rng.choice([None, 0, 3, 500]),
            "ok": rng.choice([True] * 6 + [False, None]),
            "duration_s": rng.choice(
                [rng.lognormvariate(-4, 3)] * 8
                + [0.001, 2.5, 0.0, -1.0, NAN, INF, None]
            ),
        }
        for i in range(500)
    ]
    return rows + rng.choices(rows, k=30) + [rows[250]] * 250
