"""Parse text frames from the exchange feed into typed trades."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.json_values import FLAG, INTEGER, TEXT
from tickloom.functions.numbers import DECIMAL_PATTERN, all_finite
from tickloom.functions.times import DAY, MINUTE, period_start
from tickloom.operators.blocks import BLOCK, time_blocks
from tickloom.operators.scans import running_sum, scan
from tickloom.operators.strict_json import Field, evaluated_once, with_json_fields
from tickloom.schemas import TRADE_SCHEMA
from tickloom.session import checkpoint_dataframe

TRADE_EVENT = "aggTrade"

# Maps each trade field to its key in the feed and its required JSON type.
FRAME_FIELDS = {
    "event_type": Field("e", TEXT),
    "event_time": Field("E", INTEGER),
    "symbol": Field("s", TEXT),
    "agg_trade_id": Field("a", INTEGER),
    "price": Field("p", TEXT),
    "quantity": Field("q", TEXT),
    "first_trade_id": Field("f", INTEGER),
    "last_trade_id": Field("l", INTEGER),
    "trade_time": Field("T", INTEGER),
    "buyer_is_market_maker": Field("m", FLAG),
}


def classify_frames(frames: DataFrame) -> DataFrame:
    """Parse ``frame`` into trade fields, adding a ``status`` and the first ``bad_key``.

    The status is ``trade``, ``ignored`` for valid JSON that is not a trade event,
    or ``error`` for malformed JSON and for a trade with a missing or invalid field. The
    raw text is retained only for errors.
    """
    is_trade_event = F.col("event_type").eqNullSafe(TRADE_EVENT)
    first_bad_key = F.coalesce(
        *(
            F.when(F.col(name).isNull(), field.key)
            for name, field in FRAME_FIELDS.items()
        )
    )
    status = (
        F.when(~F.col("is_json") | F.col("bad_key").isNotNull(), "error")
        .when(is_trade_event, "trade")
        .otherwise("ignored")
    )
    amounts = {name: _parse_decimal(F.col(name)) for name in ("price", "quantity")}
    return (
        evaluated_once(with_json_fields(frames, "frame", FRAME_FIELDS), **amounts)
        .withColumns({name: F.when(all_finite(name), F.col(name)) for name in amounts})
        .withColumn("bad_key", F.when(is_trade_event, first_bad_key))
        .withColumn("status", status)
        .withColumn("frame", F.when(F.col("status") == "error", F.col("frame")))
        .drop("is_json", "is_object")
    )


def accepted_trades(classified_frames: DataFrame) -> DataFrame:
    """Return the successfully parsed trades from classified frames."""
    return classified_frames.where(F.col("status") == "trade").drop(
        "frame", "status", "bad_key"
    )


def rejected_frames(classified_frames: DataFrame) -> DataFrame:
    """Return malformed frames with their raw text and first invalid key."""
    return classified_frames.where(F.col("status") == "error").drop(
        "status", *TRADE_SCHEMA.names
    )


def verdict_counts() -> list[Column]:
    """Return aggregates that count frames by status: published, ignored and parse errors."""
    status = F.col("status")
    return [
        F.count_if(status == "trade").alias("published"),
        F.count_if(status == "ignored").alias("ignored"),
        F.count_if(status == "error").alias("parse_errors"),
    ]


def ingest_counts(classified_frames: DataFrame) -> DataFrame:
    """Count frames by status per producer and minute, with the producer's cumulative counters."""
    minute_counts = classified_frames.groupBy(
        "instance", period_start("received_at", MINUTE).alias("minute_start")
    ).agg(*verdict_counts())
    return scan(
        time_blocks(checkpoint_dataframe(minute_counts), "minute_start", DAY),
        ["instance"],
        ["minute_start"],
        published_total=running_sum("published"),
        parse_errors_total=running_sum("parse_errors"),
    ).drop(BLOCK)


def select_symbols(trades: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """Filter trades to the given symbols, matching case-insensitively."""
    return trades.where(F.lower("symbol").isin([symbol.lower() for symbol in symbols]))


def subscribed_trades(trades: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Filter trades to subscribed streams, named ``<lower-case symbol>@aggTrade``."""
    stream = F.concat(F.lower("symbol"), F.lit(f"@{TRADE_EVENT}"))
    return trades.join(subscriptions, stream == F.col("stream_name"), "left_semi")


def _parse_decimal(text: Column) -> Column:
    return F.when(text.rlike(rf"\A{DECIMAL_PATTERN}\z"), text.cast("double"))
