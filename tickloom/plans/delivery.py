"""Delivery monitoring jobs: late and missing trades, connections, and database writes."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import connections, deliveries, lateness, resends, sketches
from tickloom.operators.frames import classify_frames
from tickloom.plans.shared_sql import CLASSIFIED_FRAMES, OVERDUE_TRADES, period
from tickloom.session import new_scratch_path
from tickloom.sources.recorded import read_table
from tickloom.sources.tables import write_once_and_read

_EVENTS = (
    "(SELECT DISTINCT event_id, instance, run_id, ts, kind FROM connection_events)"
)


def late_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades that arrived after their window closed, which a streaming job would drop."""
    return lateness.late_trades(read_table(spark, data_dir, "raw_trades"))


LATE_TRADES_SQL = f"""
SELECT log_offset, symbol, agg_trade_id, trade_time, quantity,
       make_timestamptz(end_ms * 1000) AS window_end, overdue_ms - 5000 AS late_by_ms
FROM {OVERDUE_TRADES} WHERE overdue_ms >= 5000
"""


def lateness_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped trades and affected candles for each candidate watermark delay."""
    return lateness.lateness_by_delay(read_table(spark, data_dir, "raw_trades"))


LATENESS_BY_DELAY_SQL = f"""
SELECT symbol, delay_s, count(*) AS trades,
       count(*) FILTER (overdue_ms >= delay_s * 1000) AS dropped_trades,
       count(DISTINCT end_ms) FILTER (overdue_ms >= delay_s * 1000) AS harmed_candles
FROM (SELECT *, unnest([0, 1, 2, 5, 10, 30, 60, 300]) AS delay_s FROM {OVERDUE_TRADES})
GROUP BY 1, 2
"""


def trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing trade IDs so they can be backfilled."""
    return resends.trade_id_gaps(read_table(spark, data_dir, "raw_trades"))


TRADE_ID_GAPS_SQL = """
SELECT symbol, lag(id) OVER by_id + 1 AS first_missing, id - 1 AS last_missing,
       id - first_missing AS missing, lag(traded) OVER by_id AS time_before, traded AS time_after
FROM (SELECT symbol, agg_trade_id AS id, first(trade_time ORDER BY log_offset) AS traded
      FROM raw_trades WHERE symbol IS NOT NULL AND agg_trade_id > 0 GROUP BY 1, 2)
WINDOW by_id AS (PARTITION BY symbol ORDER BY id)
QUALIFY missing > 0
"""


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact hourly latency percentiles from trade to exchange message to log append."""
    return lateness.feed_latency(read_table(spark, data_dir, "raw_trades"))


FEED_LATENCY_SQL = f"""
SELECT hour_start, leg, n AS trades, d[1] AS min_ms, d[(50 * n + 99) // 100] AS p50_ms,
       d[(95 * n + 99) // 100] AS p95_ms, d[(99 * n + 99) // 100] AS p99_ms, d[n] AS max_ms
FROM (
    SELECT hour_start, leg, count(*) AS n, list(delay ORDER BY delay) AS d
    FROM (
        SELECT {period("appended_at", 3600)} AS hour_start, epoch_us(appended_at) // 1000 AS came,
               unnest(['exchange', 'transport', 'total']) AS leg,
               unnest([event_time - trade_time, came - event_time, came - trade_time]) AS delay
        FROM raw_trades
        WHERE trade_time >= 1e12 AND trade_time < 1e13 AND event_time >= 1e12 AND event_time < 1e13)
    GROUP BY 1, 2)
"""


def connection_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each producer's connected flag and reconnect count after every connection event."""
    return connections.connection_state(
        read_table(spark, data_dir, "connection_events")
    )


CONNECTION_STATE_SQL = f"""
SELECT *, coalesce(last_value(CASE kind WHEN 'open' THEN 1 WHEN 'close' THEN 0 END IGNORE NULLS)
                       OVER so_far, 0) AS connected,
       greatest(count(*) FILTER (kind = 'open') OVER so_far - 1, 0) AS reconnects
FROM {_EVENTS} WINDOW so_far AS (PARTITION BY instance, run_id ORDER BY event_id)
"""


def connection_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each producer's feed outages with their duration and failed reconnect count."""
    return connections.connection_outages(
        read_table(spark, data_dir, "connection_events")
    )


CONNECTION_OUTAGES_SQL = f"""
WITH starts AS (
    SELECT * FROM {_EVENTS} WHERE kind IN ('open', 'close')
    QUALIFY kind = 'close' AND lag(kind) OVER (PARTITION BY instance ORDER BY event_id) = 'open')
SELECT s.instance, s.event_id, s.ts AS started_at, o.ts AS ended_at,
       (epoch_us(o.ts) - epoch_us(s.ts)) / 1e6 AS duration_s, o.run_id <> s.run_id AS restarted,
       (SELECT count(*) FROM {_EVENTS} e
        WHERE e.instance = s.instance AND e.kind = 'error' AND e.event_id > s.event_id
          AND (o.event_id IS NULL OR e.event_id < o.event_id)) AS errors
FROM starts s ASOF LEFT JOIN (SELECT * FROM {_EVENTS} WHERE kind = 'open') o
    ON s.instance = o.instance AND s.event_id < o.event_id
"""


def connection_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count frames per connection to detect idle connections and malformed data."""
    classified = classify_frames(read_table(spark, data_dir, "feed_frames"))
    events = read_table(spark, data_dir, "connection_events")
    return connections.connection_traffic(events, classified)


CONNECTION_TRAFFIC_SQL = f"""
WITH spans AS (
    SELECT event_id, instance, ts AS opened_at,
           lead(ts) OVER (PARTITION BY instance ORDER BY ts, event_id) AS ended_at
    FROM {_EVENTS} WHERE kind IN ('open', 'close') QUALIFY kind = 'open')
SELECT s.*, count(frame_id) AS frames, count(*) FILTER (status = 'trade') AS trades,
       count(*) FILTER (status = 'error') AS parse_errors,
       min(received_at) AS first_frame_at, max(received_at) AS last_frame_at
FROM spans s LEFT JOIN {CLASSIFIED_FRAMES} f
    ON f.instance = s.instance AND received_at >= opened_at
   AND received_at < coalesce(ended_at, 'infinity')
GROUP BY ALL
"""


def delivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each consumer's cumulative counters after every batch from its flush log."""
    return deliveries.delivery_counts(read_table(spark, data_dir, "flush_log"))


DELIVERY_COUNTS_SQL = """
SELECT batch_id, instance, run_id, ts,
       sum(coalesce(consumed, 0)) OVER so_far::BIGINT AS consumed_total,
       sum(coalesce(parse_errors, 0)) OVER so_far::BIGINT AS parse_errors_total,
       sum(if(ok, coalesce(rows_committed, 0), 0)) OVER so_far::BIGINT AS rows_committed_total,
       count(*) FILTER (ok AND rows_committed > 0) OVER so_far AS batches_flushed_total,
       count(*) FILTER (NOT ok) OVER so_far AS flush_errors_total
FROM (SELECT DISTINCT * FROM flush_log)
WINDOW so_far AS (PARTITION BY instance, run_id ORDER BY batch_id)
"""


def flush_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cumulative histogram of successful write durations for each consumer process."""
    return deliveries.flush_histogram(read_table(spark, data_dir, "flush_log"))


FLUSH_HISTOGRAM_SQL = """
SELECT instance, run_id, le, count(*) FILTER (duration_s <= le) AS bucket_count,
       count(*) AS duration_count, sum(duration_s) AS duration_sum
FROM (
    SELECT *, unnest('[0.001, 0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1, 2.5, inf]'::DOUBLE[]) le
    FROM (SELECT DISTINCT * FROM flush_log WHERE ok AND isfinite(duration_s)))
GROUP BY 1, 2, 3
"""


def approx_flush_quantiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate hourly and daily write latency percentiles within 1% from stored hourly sketches."""
    output = output or new_scratch_path(spark, "approx_flush_quantiles")
    hourly_sketches = sketches.hourly_duration_sketches(
        read_table(spark, data_dir, "flush_log")
    )
    return sketches.duration_estimates(
        write_once_and_read(hourly_sketches, output, "hourly_sketches")
    )


def approx_distinct_trades(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate hourly, daily and overall distinct trade counts from stored hourly sketches."""
    output = output or new_scratch_path(spark, "approx_distinct_trades")
    hourly_sketches = sketches.hourly_trade_sketches(
        read_table(spark, data_dir, "raw_trades")
    )
    return sketches.distinct_trade_estimates(
        write_once_and_read(hourly_sketches, output, "hourly_sketches")
    )
