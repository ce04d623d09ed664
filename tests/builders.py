"""Builders for synthetic test data. Times are given in seconds since 2024-01-01 00:00 UTC."""

import json
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.schemas import TABLE_SCHEMAS

BASE_TIME = datetime(2024, 1, 1, tzinfo=UTC)
NAN = float("nan")
INF = float("inf")
MISSING = object()


def at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def micros(seconds: float) -> int:
    return int(BASE_TIME.timestamp()) * 10**6 + round(seconds * 10**6)


def millis(seconds: float) -> int:
    return micros(seconds) // 1000


def trade(
    offset: int, seconds: float, price: float, quantity: float = 1.0, **overrides
) -> dict:
    return {
        "log_offset": offset,
        "appended_at": micros(seconds),
        "event_type": "aggTrade",
        "event_time": millis(seconds),
        "symbol": "AAAUSD",
        "agg_trade_id": offset,
        "price": price,
        "quantity": quantity,
        "first_trade_id": 10,
        "last_trade_id": 12,
        "trade_time": millis(seconds),
        "buyer_is_market_maker": True,
    } | overrides


def candle(seconds: float, price: float = 100.0, **overrides) -> dict:
    return {
        "symbol": "AAAUSD",
        "window_start": micros(seconds),
        "window_end": micros(seconds + 10),
        "vwap": price,
        "volume": 1.0,
        "trade_count": 1,
        **dict.fromkeys(("open", "high", "low", "close"), price),
    } | overrides


def sample(seconds: float, value: float | None, metric: str, **overrides) -> dict:
    return {
        "metric": metric,
        "service": metric.split("_")[0],
        "instance": "one",
        "le": None,
        "ts": micros(seconds),
        "value": value,
    } | overrides


def make_frame_json(seconds: float = 1, **overrides) -> str:
    """Build a JSON trade frame, omitting keys set to ``MISSING``."""
    fields = {
        "e": "aggTrade",
        "E": millis(seconds) + 5,
        "s": "AAAUSD",
        "a": 1,
        "p": "100.0",
    }
    fields |= {"q": "2.0", "f": 10, "l": 12, "T": millis(seconds), "m": True}
    return _to_json(fields | overrides)


def make_message_json(seconds: float = 0, price: float = 100.0, **overrides) -> str:
    """Build a JSON candle message, omitting keys set to ``MISSING``."""
    bounds = {"window_start": seconds, "window_end": seconds + 10}
    timestamps = {
        name: f"{at(time):%Y-%m-%d %H:%M:%S.%f}"[:-3] for name, time in bounds.items()
    }
    return _to_json(candle(seconds, price) | timestamps | overrides)


def make_frame_rows(*texts: str | None, first_id: int = 1) -> list[dict]:
    return [
        {
            "frame_id": frame_id,
            "instance": "one",
            "received_at": micros(frame_id),
            "frame": text,
        }
        for frame_id, text in enumerate(texts, first_id)
    ]


def make_log_rows(
    column: str, *values: str | bytes | None, first_offset: int = 1
) -> list[dict]:
    return [
        {"log_offset": offset, "appended_at": micros(offset), column: value}
        for offset, value in enumerate(values, first_offset)
    ]


def to_dataframe(
    spark: SparkSession, schema: StructType, rows: Sequence[dict]
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def append_parquet_file(folder: str, schema: StructType, rows: Sequence[dict]) -> None:
    """Atomically add a Parquet file to a streaming source directory."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    staging_path = Path(folder) / ".landing"
    pq.write_table(_to_arrow_table(schema, rows), staging_path)
    staging_path.rename(staging_path.with_name(f"{uuid.uuid4().hex}.parquet"))


def write_tables(folder: str | Path, **tables: Sequence[dict]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            _to_arrow_table(TABLE_SCHEMAS[name], rows), Path(folder) / f"{name}.parquet"
        )
    return str(folder)


def _to_arrow_table(schema: StructType, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def _to_json(fields: dict) -> str:
    return json.dumps(
        {key: value for key, value in fields.items() if value is not MISSING}
    )
