"""Row-by-row Python reference implementations for results that SQL cannot express."""

import json
import math
import struct
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from decimal import Decimal
from itertools import pairwise
from statistics import fmean, pstdev

import pyarrow.parquet as pq

from tests.compare import records
from tickloom.schemas import CANDLE_DOUBLE_COLUMNS, TRADE_SCHEMA

_WIRE_TYPES = {"string": 2, "double": 1, "long": 0, "boolean": 0}
_DEFAULTS = {"string": "", "double": 0.0, "long": 0, "boolean": False}
_FIELDS = {
    n: (field.name, field.dataType.typeName())
    for n, field in enumerate(TRADE_SCHEMA, 1)
}


def table(data_dir: str, name: str) -> list[dict]:
    return records(pq.read_table(f"{data_dir}/{name}.parquet"))


def group_rows(
    rows: Iterable[dict], key: Callable[[dict], Hashable]
) -> dict[Hashable, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def group_by_symbol(rows: Iterable[dict], *order_by: str) -> dict[str, list[dict]]:
    return group_rows(
        sorted(rows, key=lambda row: [row[c] for c in order_by]),
        lambda row: row["symbol"],
    )


def is_finite(*values: float | None) -> bool:
    return all(value is not None and math.isfinite(value) for value in values)


def filter_valid_trades(trades: Iterable[dict]) -> list[dict]:
    return [
        row
        for row in trades
        if row["symbol"] is not None
        and is_finite(row["price"], row["quantity"])
        and 10**12 <= (row["trade_time"] or 0) < 10**13
    ]


def read_positive_trades(data_dir: str) -> list[dict]:
    return [
        t
        for t in filter_valid_trades(table(data_dir, "raw_trades"))
        if min(t["price"], t["quantity"]) > 0
    ]


def read_positive_close_candles(data_dir: str) -> list[dict]:
    return [
        row for row in table(data_dir, "stored_candles") if 0 < row["close"] < math.inf
    ]


def read_finite_candles(data_dir: str) -> list[dict]:
    candles = table(data_dir, "stored_candles")
    return [
        row
        for row in candles
        if is_finite(*(row[name] for name in CANDLE_DOUBLE_COLUMNS))
    ]


def expected_frame_status(text: str) -> tuple[str, str | None]:
    """Return a frame's status and first invalid key, using Python's built-in JSON parser."""

    def require_unique_keys(pairs: list[tuple]) -> dict:
        return (
            dict(pairs)
            if len(dict(pairs)) == len(pairs)
            else raise_parse_error("repeated key")
        )

    def raise_parse_error(reason: str):
        raise ValueError(reason)

    def is_in_int64_range(value) -> bool:
        return type(value) in (int, Decimal) and -(2**63) - 1 < value < 2**63

    def is_numeric_string(value) -> bool:
        try:
            has_valid_chars = type(value) is str and set(value) <= set(
                "0123456789+-.eE"
            )
            return has_valid_chars and is_finite(float(value))
        except ValueError:
            return False

    try:
        frame = json.loads(
            text,
            object_pairs_hook=require_unique_keys,
            parse_float=Decimal,
            parse_constant=raise_parse_error,
        )
    except ValueError:
        return "error", None
    if not isinstance(frame, dict) or frame.get("e") != "aggTrade":
        return "ignored", None
    checks = dict.fromkeys("EsapqflTm", is_in_int64_range) | dict.fromkeys(
        "pq", is_numeric_string
    )
    checks |= {
        "s": lambda value: type(value) is str,
        "m": lambda value: type(value) is bool,
    }
    invalid_keys = [key for key, check in checks.items() if not check(frame.get(key))]
    return ("error", invalid_keys[0]) if invalid_keys else ("trade", None)


def encode(trade: dict) -> bytes:
    """Encode a trade in the proto3 wire format."""

    def to_varint(value: int) -> bytes:
        value %= 2**64
        return (
            bytes([value])
            if value < 128
            else bytes([value % 128 + 128]) + to_varint(value >> 7)
        )

    payload = b""
    for field_number, (name, field_type) in _FIELDS.items():
        value = trade[name]
        if field_type == "string":
            body = to_varint(len(value.encode())) + value.encode()
        else:
            body = (
                struct.pack("<d", value)
                if field_type == "double"
                else to_varint(int(value))
            )
        if any(body):
            payload += to_varint(field_number * 8 + _WIRE_TYPES[field_type]) + body
    return payload


def decode(payload: bytes | None) -> dict | None:
    """Decode a proto3 trade message, returning None if the payload is null or corrupt."""
    buffer = bytearray(payload or b"")

    def read(size: int) -> bytes:
        if size > len(buffer):
            raise ValueError("cut short")
        return bytes(buffer.pop(0) for _ in range(size))

    def read_varint(max_bytes: int = 10) -> int:
        if not max_bytes:
            raise ValueError("endless number")
        (byte,) = read(1)
        return byte if byte < 128 else byte - 128 + 128 * read_varint(max_bytes - 1)

    readers = {
        0: read_varint,
        1: lambda: read(8),
        2: lambda: read(read_varint()),
        5: lambda: read(4),
    }

    def read_field(tag: int) -> int | bytes | None:
        if not 8 <= tag < 2**32 or tag % 8 not in (*readers, 3):
            raise ValueError("invalid tag")
        if tag % 8 in readers:
            return readers[tag % 8]()
        while (nested_tag := read_varint()) != tag + 1:
            read_field(nested_tag)
        return None

    converters = {
        "string": bytes.decode,
        "double": lambda raw: struct.unpack("<d", raw)[0],
        "long": lambda raw: (raw + 2**63) % 2**64 - 2**63,
        "boolean": bool,
    }
    trade = {name: _DEFAULTS[field_type] for name, field_type in _FIELDS.values()}
    try:
        while buffer:
            tag = read_varint()
            raw, (field_number, wire_type) = read_field(tag), divmod(tag, 8)
            name, field_type = _FIELDS.get(field_number, (None, None))
            if name and _WIRE_TYPES[field_type] == wire_type:
                trade[name] = converters[field_type](raw)
    except ValueError:
        return None
    return None if payload is None else trade


def compute_candle_values(trades: list[dict]) -> tuple:
    """Return (vwap, volume, trade count, open, high, low, close) for already sorted trades."""
    prices = [t["price"] for t in trades]
    volume = sum(t["quantity"] for t in trades)
    vwap = sum(t["price"] * t["quantity"] for t in trades) / volume if volume else None
    return vwap, volume, len(trades), prices[0], max(prices), min(prices), prices[-1]


def range_bars(trades: list[dict], ratio: float = 1.005) -> list[tuple]:
    rows = []
    for symbol, history in group_by_symbol(trades, "trade_time", "log_offset").items():
        bar, bar_no = [], 1
        for trade in history:
            bar.append(trade)
            _, volume, count, open_price, high, low, close_price = (
                compute_candle_values(bar)
            )
            is_complete = high >= low * ratio
            if is_complete or trade is history[-1]:
                times = bar[0]["trade_time"], trade["trade_time"]
                ohlc = open_price, high, low, close_price
                rows.append((symbol, bar_no, *times, *ohlc, volume, count, is_complete))
                bar, bar_no = [], bar_no + 1
    return rows


def clipped_hourly_vwap(trades: list[dict]) -> list[tuple]:
    rows = []
    groups = group_rows(
        trades, lambda t: (t["symbol"], t["trade_time"] // 3_600_000 * 3_600_000_000)
    )
    for key, hourly_trades in groups.items():
        retained, passes = hourly_trades, 0
        while True:
            prices = [t["price"] for t in retained]
            mean = fmean(prices)
            max_deviation = 3 * pstdev(prices) + 1e-6 * mean
            inliers = [t for t in retained if abs(t["price"] - mean) <= max_deviation]
            if len(inliers) == len(retained):
                break
            retained, passes = inliers, passes + 1
        vwap, _, count, _, high, low, _ = compute_candle_values(retained)
        rows.append((*key, vwap, high, low, count, len(hourly_trades) - count, passes))
    return rows


def price_alerts(trades: list[dict]) -> list[tuple]:
    rows = []
    for symbol, history in group_by_symbol(trades, "log_offset").items():
        last_alert_time = -math.inf
        for prev, trade in pairwise(history):
            price, time = trade["price"], trade["trade_time"]
            exceeds_threshold = (
                price > prev["price"] * 1.005 or price < prev["price"] * 0.995
            )
            if exceeds_threshold and time >= last_alert_time + 60_000:
                rows.append((trade["log_offset"], symbol, time, price, prev["price"]))
                last_alert_time = time
    return rows


def ema_macd(candles: list[dict]) -> list[tuple]:
    def compute_ema(values: list[float], span: int) -> list[float]:
        result = values[:1]
        for value in values[1:]:
            result.append(result[-1] + 2 / (span + 1) * (value - result[-1]))
        return result

    rows = []
    for symbol, history in group_by_symbol(candles, "window_start").items():
        fast, slow = (
            compute_ema([row["close"] for row in history], span) for span in (12, 26)
        )
        macd = [a - b for a, b in zip(fast, slow)]
        for row, *values in zip(history, fast, slow, macd, compute_ema(macd, 9)):
            rows.append((symbol, row["window_start"], *values))
    return rows


def rsi_and_true_range(candles: list[dict]) -> list[tuple]:
    rows = []
    for symbol, history in group_by_symbol(candles, "window_start").items():
        rows += [(symbol, row["window_start"], None, None) for row in history[:14]]
        price_moves, smoothed = [], []
        for prev, row in pairwise(history):
            prev_close = prev["close"]
            high = row["high"]
            low = row["low"]
            close = row["close"]
            true_range = max(high - low, abs(high - prev_close), abs(low - prev_close))
            price_moves.append(
                (max(close - prev_close, 0), max(prev_close - close, 0), true_range)
            )
            smoothed = [
                (13 * old + new) / 14 for old, new in zip(smoothed, price_moves[-1])
            ]
            if len(price_moves) == 14:
                smoothed = [fmean(values) for values in zip(*price_moves)]
            if smoothed:
                gain, loss, atr = smoothed
                rsi = 100 * gain / (gain + loss) if gain + loss else None
                rows.append((symbol, row["window_start"], rsi, atr))
    return rows


def minute_returns(candles: list[dict]) -> dict[str, dict[int, float]]:
    returns = {}
    for symbol, history in group_by_symbol(candles, "window_start").items():
        closes = {row["window_start"] // 60_000_000: row["close"] for row in history}
        returns[symbol] = {
            m: math.log(closes[m] / closes[m - 1]) for m in closes if m - 1 in closes
        }
    return returns


def garch(returns: list[float], alpha: float, beta: float) -> tuple[float, float]:
    """Return the mean GARCH(1,1) loss and the one-step-ahead variance forecast."""
    variance = long_run_variance = fmean(r * r for r in returns)
    loss = 0.0
    for r in returns:
        loss += math.log(variance) + r * r / variance
        variance = (
            long_run_variance * (1 - alpha - beta) + alpha * r * r + beta * variance
        )
    return loss / len(returns), variance
