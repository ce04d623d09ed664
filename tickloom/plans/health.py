"""Jobs that monitor producer and consumer health from metric samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.health import FLUSH_BUCKET_BOUNDS
from tickloom.functions.times import utc_date
from tickloom.operators import (
    frames,
    health_panels,
    metric_history,
    metric_pages,
    stack_metrics,
)
from tickloom.operators.health_panels import latest_sample_time
from tickloom.plans.delivery import CONNECTION_STATE_SQL, DELIVERY_COUNTS_SQL
from tickloom.plans.shared_sql import CLASSIFIED_FRAMES, DECIMAL_PATTERN, period
from tickloom.session import new_scratch_path
from tickloom.sources.recorded import read_table, stream_table
from tickloom.sources.sample_table import open_sample_table
from tickloom.sources.tables import write_once_and_read
from tickloom.streaming.metrics import build_collection_jobs, read_collected_samples
from tickloom.streaming.runtime import drain

_SAMPLE_LINE = f'[A-Za-z0-9_]+([{{]le="({DECIMAL_PATTERN}|[+]Inf)"[}}])? ({DECIMAL_PATTERN}|[+-]Inf|NaN)'
_FINITE_SAMPLES = """(
    SELECT DISTINCT instance, metric, le, ts, value FROM metric_samples WHERE isfinite(value))"""
_NOW = "(SELECT max(ts) FROM metric_samples)"
_STATUS = """
    CASE metric
        WHEN 'producer_websocket_connected' THEN CASE value WHEN 1 THEN 'UP' WHEN 0 THEN 'DOWN' END
        WHEN 'producer_websocket_reconnects_total' THEN
            CASE WHEN value < 1 THEN 'green' WHEN value < 10 THEN 'yellow' ELSE 'red' END
    END"""


def _grid_samples_sql(samples: str, lookback_s: int) -> str:
    """Build SQL that emits each sample once per grid ``tick`` whose lookback window contains it."""
    return f"""(
        SELECT *, unnest(range((t + 4999999) // 5000000 * 5000000, t + {lookback_s}000000, 5000000))
                      AS tick
        FROM (SELECT *, epoch_us(ts) AS t FROM {samples}))"""


def _counter_rates_sql(condition: str, lookback_s: int) -> str:
    samples = f"(SELECT * FROM {_FINITE_SAMPLES} WHERE {condition})"
    return f"""(
        WITH paired AS (
            SELECT *, lag(value) OVER (PARTITION BY instance, metric, le, tick ORDER BY t) AS prior
            FROM {_grid_samples_sql(samples, lookback_s)}),
        spans AS (
            SELECT instance, metric, le, tick, count(*) - 1 AS steps, max(t) - min(t) AS covered,
                   arg_min(value, t) AS initial, min(t) - tick + {lookback_s}000000 AS to_start,
                   tick - max(t) AS to_end,
                   arg_max(value, t) - initial + sum(if(value < prior, prior, 0)) AS increase
            FROM paired GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2),
        edges AS (
            SELECT *, covered / steps / 2 AS half_gap,
                   if(10 * to_start * steps >= 11 * covered, half_gap, to_start) AS head,
                   if(10 * to_end * steps >= 11 * covered, half_gap, to_end) AS tail,
                   if(increase > 0 AND initial >= 0, least(head, covered * initial / increase),
                      head) AS capped_head
            FROM spans)
        SELECT instance, metric, le, make_timestamptz(tick) AS ts,
               increase * (covered + capped_head + tail) / covered / {lookback_s} AS rate
        FROM edges)"""


def collect_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream scraped metrics into a date-partitioned sample table and record failed scrapes."""
    output = output or new_scratch_path(spark, "collect_metrics")
    samples_path = f"{output}/samples"
    drain(
        *build_collection_jobs(
            stream_table(spark, data_dir, "metric_scrapes"), samples_path, output
        )
    )
    return read_collected_samples(spark, samples_path).drop("sample_date")


COLLECT_METRICS_SQL = f"""
WITH lines AS (
    SELECT *, unnest(string_split(body, chr(10))) AS line,
           generate_subscripts(string_split(body, chr(10)), 1)::INT AS line_no
    FROM metric_scrapes WHERE ends_with(body, chr(10))),
sound AS (
    SELECT * FROM lines WHERE line <> '' AND NOT starts_with(line, '#')
    QUALIFY bool_and(regexp_full_match(line, '{_SAMPLE_LINE}')) OVER (PARTITION BY scrape_id))
SELECT scrape_id, line_no, regexp_extract(line, '^[A-Za-z0-9_]+') AS metric, job_name AS service,
       instance, nullif(split_part(line, '"', 2), '')::DOUBLE AS le, scraped_at AS ts,
       split_part(line, ' ', 2)::DOUBLE AS value
FROM sound QUALIFY line_no = min(line_no) OVER (PARTITION BY scrape_id, metric, le)
"""


def scrape_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scrape success rate and failure counts by reason, per instance and minute."""
    return metric_pages.scrape_availability(
        read_table(spark, data_dir, "metric_scrapes")
    )


SCRAPE_AVAILABILITY_SQL = rf"""
SELECT job_name AS service, instance, {period("scraped_at", 60)} AS minute_start,
       count(*) AS scrapes, count(*) FILTER (body IS NULL) AS no_answer,
       count(*) FILTER (NOT sound AND NOT ends_with(body, chr(10))) AS cut_short,
       count(*) FILTER (NOT sound AND ends_with(body, chr(10))) AS bad_line,
       count(*) FILTER (sound) / count(*) AS availability
FROM (SELECT *, regexp_full_match(body, '((#.*|{_SAMPLE_LINE})?\n)*') AS sound FROM metric_scrapes)
GROUP BY 1, 2, 3
"""


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-second publish, consume and commit rates.

    Rates use one-minute sliding windows and account for counter resets.
    """
    return health_panels.throughput(read_table(spark, data_dir, "metric_samples"))


COUNTER_RATES_SQL = "SELECT instance, metric, ts, rate FROM " + _counter_rates_sql(
    f"le IS NULL AND metric IN {tuple(health_panels.THROUGHPUT_SERIES)}", 60
)


def flush_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 write latency from five-minute histogram bucket rates."""
    return health_panels.flush_latency(read_table(spark, data_dir, "metric_samples"))


_IS_BUCKET = (
    "metric = 'consumer_flush_duration_seconds_bucket' AND le > 0 AND NOT isnan(le)"
)

FLUSH_LATENCY_QUANTILES_SQL = f"""
WITH raised AS (
    SELECT *, max(rate) OVER (PARTITION BY instance, ts ORDER BY le) AS reached
    FROM {_counter_rates_sql(_IS_BUCKET, 300)}),
histograms AS (
    SELECT instance, ts, [0.0::DOUBLE] || list(le ORDER BY le) AS bounds,
           [0.0::DOUBLE] || list(reached ORDER BY le) AS rates, max(reached) AS total
    FROM raised GROUP BY 1, 2 HAVING isinf(max(le)) AND count(*) >= 2),
estimates AS (
    SELECT *, 1 + len([r FOR r IN rates IF r < q * total * (1 - 1e-9)]) AS i,
           CASE WHEN total <= 0 THEN NULL WHEN isinf(bounds[i]) THEN bounds[i - 1]
                ELSE bounds[i - 1] + (bounds[i] - bounds[i - 1])
                     * (q * total - rates[i - 1]) / (rates[i] - rates[i - 1]) END AS estimate
    FROM (SELECT *, unnest([0.5, 0.95, 0.99]::DOUBLE[]) AS q FROM histograms))
SELECT instance, ts, max(estimate) FILTER (q = 0.5) AS p50,
       max(estimate) FILTER (q = 0.95) AS p95, max(estimate) FILTER (q = 0.99) AS p99
FROM estimates GROUP BY 1, 2
"""


def metric_grid_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the connection, memory, error and batch fill metrics to a 5-second grid."""
    samples = read_table(spark, data_dir, "metric_samples")
    return health_panels.plotted_series(samples, latest_sample_time(samples))


_PLOTTED_SAMPLES = f"""(
    SELECT * FROM metric_samples
    WHERE le IS NULL AND value IS NOT NULL AND metric IN {health_panels.PLOTTED_METRICS})"""

METRIC_GRID_SERIES_SQL = f"""
SELECT instance, metric, make_timestamptz(tick) AS ts, arg_max(value, t) AS value
FROM {_grid_samples_sql(_PLOTTED_SAMPLES, 300)} WHERE tick <= epoch_us({_NOW})
GROUP BY 1, 2, 3 HAVING NOT isnan(arg_max(value, t))
"""


def health_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all dashboard series per instance for the 30 minutes up to the latest sample."""
    samples = read_table(spark, data_dir, "metric_samples")
    return health_panels.health_dashboard(samples, latest_sample_time(samples))


HEALTH_DASHBOARD_SQL = f"""
SELECT instance, metric AS series, ts, value,
       ts = max(ts) OVER (PARTITION BY instance, metric) AS is_latest, {_STATUS} AS status
FROM (
    ({METRIC_GRID_SERIES_SQL})
    UNION ALL
    SELECT instance, CASE WHEN metric LIKE '%published%' THEN 'produced'
                          WHEN metric LIKE '%consumed%' THEN 'consumed'
                          ELSE 'rows committed' END, ts, rate
    FROM ({COUNTER_RATES_SQL})
    UNION ALL
    SELECT instance, unnest(['p50', 'p95', 'p99']), ts, unnest([p50, p95, p99])
    FROM ({FLUSH_LATENCY_QUANTILES_SQL}))
WHERE value IS NOT NULL AND ts BETWEEN {_NOW} - INTERVAL 30 MINUTE AND {_NOW}
"""


def latest_health_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value, status and age of each metric on each instance."""
    samples = read_table(spark, data_dir, "metric_samples")
    return health_panels.latest_status(samples, latest_sample_time(samples))


LATEST_HEALTH_STATUS_SQL = f"""
SELECT instance, metric, service, ts, value, (epoch_us({_NOW}) - epoch_us(ts)) / 1e6 AS age_s,
       {_STATUS} AS status
FROM metric_samples WHERE le IS NULL AND isfinite(value)
QUALIFY row_number() OVER (PARTITION BY instance, metric ORDER BY ts DESC) = 1
"""


def health_status_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each producer's connection and reconnect status intervals with sample counts."""
    return metric_history.status_episodes(read_table(spark, data_dir, "metric_samples"))


HEALTH_STATUS_EPISODES_SQL = f"""
WITH rated AS (
    SELECT *, {_STATUS} AS status FROM {_FINITE_SAMPLES} WHERE le IS NULL AND status IS NOT NULL),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY instance, metric ORDER BY ts)
              - row_number() OVER (PARTITION BY instance, metric, status ORDER BY ts) AS island
    FROM rated)
SELECT instance, metric, min(ts) AS started_at,
       lead(min(ts)) OVER (PARTITION BY instance, metric ORDER BY min(ts)) AS ended_at,
       status, count(*) AS samples
FROM islands GROUP BY instance, metric, status, island
"""


def scrape_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which an instance reported no metrics, so its health was unknown."""
    samples = read_table(spark, data_dir, "metric_samples")
    return metric_history.scrape_gaps(samples, latest_sample_time(samples))


SCRAPE_GAPS_SQL = f"""
SELECT instance, ts AS last_seen, lead(ts) OVER (PARTITION BY instance ORDER BY ts) AS next_seen,
       (epoch_us(coalesce(next_seen, {_NOW})) - epoch_us(ts)) / 1e6 AS gap_s
FROM (SELECT DISTINCT instance, ts FROM {_FINITE_SAMPLES})
QUALIFY gap_s > 7.5
"""


def downsample_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Downsample all series into a table of five-minute summaries, partitioned by date."""
    output = output or new_scratch_path(spark, "downsample_metrics")
    summaries = metric_history.downsample(read_table(spark, data_dir, "metric_samples"))
    with_date = summaries.withColumn("period_date", utc_date("period_start"))
    sort_columns = ["metric", "instance", "le", "period_start"]
    return write_once_and_read(
        with_date, output, "summaries", ["period_date"], sort_columns
    ).drop("period_date")


DOWNSAMPLE_METRICS_SQL = f"""
SELECT instance, metric, le, {period("ts", 300)} AS period_start, count(*) AS samples,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       arg_max(value, ts) AS end_value,
       sum(CASE WHEN prior IS NULL THEN 0 WHEN value < prior THEN value ELSE value - prior END)
           FILTER (regexp_matches(metric, '_(total|count|sum|bucket)$')) AS increase
FROM (SELECT *, lag(value) OVER (PARTITION BY instance, metric, le ORDER BY ts) AS prior
      FROM {_FINITE_SAMPLES})
GROUP BY 1, 2, 3, 4
"""


def publish_stack_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write 5-second metric samples derived from feed frames, connection events and flushes.

    To run the health jobs on these samples, pass ``output`` as their ``data_dir``.
    """
    classified = frames.classify_frames(read_table(spark, data_dir, "feed_frames"))
    grouped_frames = classified.groupBy("instance", F.col("received_at").alias("ts"))
    producer_samples = stack_metrics.producer_samples(
        grouped_frames.agg(*frames.verdict_counts()),
        read_table(spark, data_dir, "connection_events"),
    )
    consumer_samples = stack_metrics.consumer_samples(
        read_table(spark, data_dir, "flush_log")
    )
    output = output or new_scratch_path(spark, "publish_stack_metrics")
    open_sample_table(spark, f"{output}/metric_samples.parquet").overwrite(
        producer_samples.union(consumer_samples)
    )
    return read_table(spark, output, "metric_samples")


def _live_instances_sql(records: str) -> str:
    return f"(SELECT DISTINCT instance, make_timestamptz(tick) AS ts FROM {_grid_samples_sql(records, 60)})"


PUBLISH_STACK_METRICS_SQL = f"""
WITH frames AS MATERIALIZED (SELECT instance, received_at AS ts, status FROM {CLASSIFIED_FRAMES}),
states AS (
    SELECT *, min(ts) OVER (PARTITION BY instance, run_id) AS since FROM ({CONNECTION_STATE_SQL})),
latest_events AS (
    SELECT g.*, arg_max(s, event_id) AS state
    FROM {_live_instances_sql("(FROM frames UNION ALL BY NAME FROM connection_events)")} g
    LEFT JOIN states s ON s.instance = g.instance AND s.ts <= g.ts GROUP BY ALL),
producers AS (
    SELECT g.instance, g.ts, coalesce(state.connected, 0)::DOUBLE AS producer_websocket_connected,
           coalesce(state.reconnects, 0) AS producer_websocket_reconnects_total,
           count(*) FILTER (status = 'trade') AS producer_messages_published_total,
           count(*) FILTER (status = 'error') AS producer_parse_errors_total
    FROM latest_events g LEFT JOIN frames f
      ON f.instance = g.instance AND f.ts <= g.ts AND f.ts >= coalesce(state.since, '-infinity')
    GROUP BY ALL),
latest_batches AS (
    SELECT g.*, arg_max(d, batch_id) AS batch
    FROM {_live_instances_sql("flush_log")} g
    JOIN ({DELIVERY_COUNTS_SQL}) d ON d.instance = g.instance AND d.ts <= g.ts GROUP BY ALL),
durations AS (
    SELECT g.*, coalesce(list(duration_s) FILTER (duration_s IS NOT NULL), []) AS seconds
    FROM latest_batches g
    LEFT JOIN (SELECT DISTINCT * FROM flush_log WHERE ok AND isfinite(duration_s)) f
      ON f.instance = g.instance AND f.run_id = batch.run_id AND f.batch_id <= batch.batch_id
    GROUP BY ALL),
consumers AS (
    SELECT instance, ts, batch.consumed_total AS consumer_messages_consumed_total,
           batch.parse_errors_total AS consumer_parse_errors_total,
           batch.rows_committed_total AS consumer_rows_committed_total,
           batch.batches_flushed_total AS consumer_batches_flushed_total,
           batch.flush_errors_total AS consumer_flush_errors_total,
           len(seconds) AS consumer_flush_duration_seconds_count,
           coalesce(list_sum(seconds), 0) AS consumer_flush_duration_seconds_sum
    FROM durations)
SELECT metric, split_part(metric, '_', 1) AS service, instance, le, ts, value::DOUBLE AS value
FROM (
    FROM (UNPIVOT producers ON COLUMNS('^producer_') INTO NAME metric VALUE value)
    UNION ALL BY NAME
    FROM (UNPIVOT consumers ON COLUMNS('^consumer_') INTO NAME metric VALUE value)
    UNION ALL BY NAME
    SELECT 'consumer_flush_duration_seconds_bucket' AS metric, instance, ts, le,
           len([duration FOR duration IN seconds IF duration <= le]) AS value
    FROM (SELECT *, unnest('{list(FLUSH_BUCKET_BOUNDS)}'::DOUBLE[]) AS le FROM durations))
"""
