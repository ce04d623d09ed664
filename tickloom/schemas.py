"""Schemas for all records that the jobs read or write."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# A field's position is also its field number in the binary trade message.
TRADE_SCHEMA = build_schema(
    event_type=STRING,
    event_time=LONG,
    symbol=STRING,
    agg_trade_id=LONG,
    price=DOUBLE,
    quantity=DOUBLE,
    first_trade_id=LONG,
    last_trade_id=LONG,
    trade_time=LONG,
    buyer_is_market_maker=BOOLEAN,
)

CANDLE_VALUES_SCHEMA = build_schema(
    vwap=DOUBLE,
    volume=DOUBLE,
    trade_count=LONG,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
)
CANDLE_SCHEMA = build_schema(
    build_schema(symbol=STRING, window_start=TIMESTAMP, window_end=TIMESTAMP),
    CANDLE_VALUES_SCHEMA,
)
CANDLE_KEY = ("symbol", "window_start")
CANDLE_DOUBLE_COLUMNS = tuple(
    field.name for field in CANDLE_SCHEMA if field.dataType == DOUBLE
)

LOG_POSITION_SCHEMA = build_schema(log_offset=LONG, appended_at=TIMESTAMP)

FEED_FRAMES_SCHEMA = build_schema(
    frame_id=LONG, instance=STRING, received_at=TIMESTAMP, frame=STRING
)
TRADE_PAYLOADS_SCHEMA = build_schema(LOG_POSITION_SCHEMA, payload=BINARY)
RAW_TRADES_SCHEMA = build_schema(LOG_POSITION_SCHEMA, TRADE_SCHEMA)
CANDLE_MESSAGES_SCHEMA = build_schema(LOG_POSITION_SCHEMA, message=STRING)
PANEL_REQUESTS_SCHEMA = build_schema(
    request_id=LONG,
    requested_at=TIMESTAMP,
    symbol=STRING,
    range_from=TIMESTAMP,
    range_to=TIMESTAMP,
    max_points=INT,
)
SUBSCRIPTIONS_SCHEMA = build_schema(subscription_id=LONG, stream_name=STRING)
METRIC_SCRAPES_SCHEMA = build_schema(
    scrape_id=LONG, job_name=STRING, instance=STRING, scraped_at=TIMESTAMP, body=STRING
)
METRIC_SAMPLES_SCHEMA = build_schema(
    metric=STRING,
    service=STRING,
    instance=STRING,
    le=DOUBLE,
    ts=TIMESTAMP,
    value=DOUBLE,
)
CONNECTION_EVENTS_SCHEMA = build_schema(
    event_id=LONG,
    instance=STRING,
    run_id=LONG,
    ts=TIMESTAMP,
    kind=STRING,
    reason=STRING,
)
FLUSH_LOG_SCHEMA = build_schema(
    batch_id=LONG,
    instance=STRING,
    run_id=LONG,
    ts=TIMESTAMP,
    consumed=LONG,
    parse_errors=LONG,
    rows_committed=LONG,
    ok=BOOLEAN,
    duration_s=DOUBLE,
)

TABLE_SCHEMAS = {
    "feed_frames": FEED_FRAMES_SCHEMA,
    "trade_payloads": TRADE_PAYLOADS_SCHEMA,
    "raw_trades": RAW_TRADES_SCHEMA,
    "candle_messages": CANDLE_MESSAGES_SCHEMA,
    "stored_candles": CANDLE_SCHEMA,
    "panel_requests": PANEL_REQUESTS_SCHEMA,
    "subscriptions": SUBSCRIPTIONS_SCHEMA,
    "metric_scrapes": METRIC_SCRAPES_SCHEMA,
    "metric_samples": METRIC_SAMPLES_SCHEMA,
    "connection_events": CONNECTION_EVENTS_SCHEMA,
    "flush_log": FLUSH_LOG_SCHEMA,
}
