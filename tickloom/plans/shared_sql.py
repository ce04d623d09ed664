"""DuckDB SQL fragments shared by the ``*_SQL`` statements."""

CANDLE_COLUMNS = "symbol, window_start, window_end, vwap, volume, trade_count, open, high, low, close"
TRADE_COLUMNS = """
    event_type, event_time, symbol, agg_trade_id, price, quantity,
    first_trade_id, last_trade_id, trade_time, buyer_is_market_maker"""

DECIMAL_PATTERN = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
JSON_NUMERIC_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def period(timestamp_expr: str, seconds: int | str) -> str:
    """Return SQL that floors a timestamp to the start of its epoch-aligned period."""
    ts_us = f"epoch_us({timestamp_expr})"
    period_us = f"({seconds}::BIGINT * 1000000)"
    return f"make_timestamptz({ts_us} - ({ts_us} % {period_us} + {period_us}) % {period_us})"


def trade_period_sql(seconds: int) -> str:
    """Return SQL that floors ``trade_time`` to the start of its epoch-aligned period."""
    return period("make_timestamptz(trade_time * 1000)", seconds)


def candles_sql(trades: str, order: str = "log_offset") -> str:
    """Return a subquery that aggregates the ``trades`` relation into 10-second candles."""
    return f"""(
        SELECT symbol, {trade_period_sql(10)} AS window_start,
               window_start + INTERVAL 10 SECOND AS window_end,
               sum(price * quantity) / nullif(sum(quantity), 0) AS vwap,
               sum(quantity) AS volume, count(*) AS trade_count,
               first(price ORDER BY {order}) AS open, max(price) AS high,
               min(price) AS low, last(price ORDER BY {order}) AS close
        FROM {trades} GROUP BY 1, 2)"""


def deduplicated_trades_sql(trades: str) -> str:
    """Return a subquery that deduplicates the ``trades`` relation, keeping the earliest offset."""
    return f"""(
        SELECT * FROM {trades}
        QUALIFY agg_trade_id IS NULL
             OR log_offset = min(log_offset) OVER (PARTITION BY symbol, agg_trade_id))"""


TRADE_DATE = "make_timestamp(trade_time * 1000)::DATE"
WINDOW_DATE = "make_timestamp(epoch_us(window_start))::DATE"

USABLE_TRADES = """(
    SELECT * FROM raw_trades
    WHERE symbol IS NOT NULL AND isfinite(price) AND isfinite(quantity)
      AND trade_time >= 1000000000000 AND trade_time < 10000000000000)"""
POSITIVE_TRADES = f"(SELECT * FROM {USABLE_TRADES} WHERE price > 0 AND quantity > 0)"
LATEST_TRADE_TIME = f"(SELECT max(trade_time) FROM {USABLE_TRADES})"

OVERDUE_TRADES = f"""(
    SELECT *, trade_time // 10000 * 10000 + 10000 AS end_ms,
           max(trade_time) OVER (ORDER BY log_offset
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - end_ms AS overdue_ms
    FROM {USABLE_TRADES})"""

IS_FINITE_CANDLE = """(
    isfinite(vwap) AND isfinite(volume) AND isfinite(open) AND isfinite(high)
    AND isfinite(low) AND isfinite(close))"""
FINITE_CANDLES = f"(SELECT * FROM stored_candles WHERE {IS_FINITE_CANDLE})"
PRICED_CANDLES = "(SELECT * FROM stored_candles WHERE isfinite(close) AND close > 0)"

ROLLUP_AGGREGATES = """
    sum(vwap * volume) / nullif(sum(volume), 0) AS vwap, sum(volume) AS volume,
    sum(trade_count)::BIGINT AS trade_count, arg_min(open, window_start) AS open,
    max(high) AS high, min(low) AS low, arg_max(close, window_start) AS close,
    count(*) AS candles"""


def _json_document(column: str) -> str:
    keys = f"json_keys({column})"
    return f"""CASE WHEN json_valid({column}) THEN
                   CASE WHEN len({keys}) = len(list_distinct({keys})) THEN {column}::JSON END END"""


def _json_text(key: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{key}') = 'VARCHAR' THEN doc ->> '$.{key}' END"


def _json_integer(key: str) -> str:
    return f"""CASE json_type(doc, '$.{key}')
                   WHEN 'DOUBLE' THEN try_cast(trunc((doc ->> '$.{key}')::DOUBLE) AS BIGINT)
                   WHEN 'BIGINT' THEN try_cast(doc ->> '$.{key}' AS BIGINT)
                   WHEN 'UBIGINT' THEN try_cast(doc ->> '$.{key}' AS BIGINT) END"""


def _finite_if(condition: str, key: str) -> str:
    value = f"try_cast(doc ->> '$.{key}' AS DOUBLE)"
    return f"CASE WHEN {condition} AND isfinite({value}) THEN {value} END"


def _json_number(key: str) -> str:
    return _finite_if(f"json_type(doc, '$.{key}') IN {JSON_NUMERIC_TYPES}", key)


def _json_decimal_text(key: str) -> str:
    return _finite_if(f"regexp_full_match({_json_text(key)}, '{DECIMAL_PATTERN}')", key)


CLASSIFIED_FRAMES = f"""(
    SELECT *,
           CASE WHEN event_type = 'aggTrade' THEN
               CASE WHEN event_time IS NULL THEN 'E' WHEN symbol IS NULL THEN 's'
                    WHEN agg_trade_id IS NULL THEN 'a' WHEN price IS NULL THEN 'p'
                    WHEN quantity IS NULL THEN 'q' WHEN first_trade_id IS NULL THEN 'f'
                    WHEN last_trade_id IS NULL THEN 'l' WHEN trade_time IS NULL THEN 'T'
                    WHEN buyer_is_market_maker IS NULL THEN 'm' END END AS bad_key,
           CASE WHEN doc IS NULL OR bad_key IS NOT NULL THEN 'error'
                WHEN event_type = 'aggTrade' THEN 'trade' ELSE 'ignored' END AS status
    FROM (
        SELECT *, {_json_text("e")} AS event_type, {_json_integer("E")} AS event_time,
               {_json_text("s")} AS symbol, {_json_integer("a")} AS agg_trade_id,
               {_json_decimal_text("p")} AS price, {_json_decimal_text("q")} AS quantity,
               {_json_integer("f")} AS first_trade_id, {_json_integer("l")} AS last_trade_id,
               {_json_integer("T")} AS trade_time,
               CASE WHEN json_type(doc, '$.m') = 'BOOLEAN' THEN (doc ->> '$.m') = 'true' END
                   AS buyer_is_market_maker
        FROM (SELECT *, {_json_document("frame")} AS doc FROM feed_frames)))"""


def _parse_utc_timestamp(column: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d([.]\d{3})?"
    return f"""CASE WHEN regexp_full_match({column}, '{pattern}')
                    THEN make_timestamptz(epoch_us(try_cast({column} AS TIMESTAMP))) END"""


PARSED_MESSAGES = f"""(
    SELECT *, {_parse_utc_timestamp("start_text")} AS window_start, {_parse_utc_timestamp("end_text")} AS window_end,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                WHEN symbol || start_text || end_text IS NULL OR trade_count IS NULL
                  OR list_count([vwap, volume, open, high, low, close]) < 6 THEN 'bad_field'
                WHEN window_start IS NULL OR window_end IS NULL THEN 'bad_time' END AS fault
    FROM (
        SELECT *, {_json_text("symbol")} AS symbol, {_json_text("window_start")} AS start_text,
               {_json_text("window_end")} AS end_text, {_json_number("vwap")} AS vwap,
               {_json_number("volume")} AS volume, {_json_integer("trade_count")} AS trade_count,
               {_json_number("open")} AS open, {_json_number("high")} AS high,
               {_json_number("low")} AS low, {_json_number("close")} AS close
        FROM (SELECT *, {_json_document("message")} AS doc FROM candle_messages)))"""

LATEST_MESSAGES = f"""(
    SELECT *, count(*) OVER candle AS versions
    FROM {PARSED_MESSAGES} WHERE fault IS NULL
    WINDOW candle AS (PARTITION BY symbol, window_start)
    QUALIFY log_offset = max(log_offset) OVER candle)"""
