"""Table maintenance: creation, archival, backfill, data quality checks and retention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators import audits
from tickloom.operators.candles import build_candles
from tickloom.plans.shared_sql import (
    CANDLE_COLUMNS,
    FINITE_CANDLES,
    IS_FINITE_CANDLE,
    ROLLUP_AGGREGATES,
    TRADE_DATE,
    USABLE_TRADES,
    WINDOW_DATE,
    candles_sql,
    deduplicated_trades_sql,
    period,
)
from tickloom.schemas import CANDLE_SCHEMA, CANDLE_KEY
from tickloom.session import checkpoint_dataframe, new_scratch_path
from tickloom.sources import archive, candle_table
from tickloom.sources.recorded import read_table
from tickloom.sources.tables import write_once


def create_candle_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the stored candles into a partitioned table and summarize it by date and symbol."""
    output = output or new_scratch_path(spark, "create_candle_table")
    stored_df = read_table(spark, data_dir, "stored_candles")
    table = candle_table.create_candle_table(f"{output}/candles", stored_df)
    return (
        table.read()
        .groupBy("window_date", "symbol")
        .agg(
            F.count("*").alias("candles"),
            F.min("window_start").alias("first_start"),
            F.max("window_start").alias("last_start"),
            F.try_sum("trade_count").alias("trades"),
        )
    )


CREATE_CANDLE_TABLE_SQL = f"""
SELECT {WINDOW_DATE} AS window_date, symbol, count(*) AS candles,
       min(window_start) AS first_start, max(window_start) AS last_start,
       sum(trade_count)::BIGINT AS trades
FROM stored_candles GROUP BY 1, 2
"""


def archive_trades(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive deduplicated valid trades, quarantine invalid ones and summarize the archive."""
    output = output or new_scratch_path(spark, "archive_trades")
    archived_df = archive.archive_trades(
        read_table(spark, data_dir, "raw_trades"), output
    )
    return archived_df.groupBy("trade_date", "symbol").agg(
        F.count("*").alias("trades"),
        F.sum("quantity").alias("volume"),
        F.min("trade_time").alias("first_trade_time"),
        F.max("trade_time").alias("last_trade_time"),
    )


ARCHIVE_TRADES_SQL = f"""
SELECT {TRADE_DATE} AS trade_date, symbol, count(*) AS trades, sum(quantity) AS volume,
       min(trade_time) AS first_trade_time, max(trade_time) AS last_trade_time
FROM {deduplicated_trades_sql(USABLE_TRADES)} GROUP BY 1, 2
"""


def backfill_candles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recompute candles from the trades and upsert them into a copy of the stored table.

    Zero-volume candles are written to ``rejected_candles``. Returns the final table with an
    ``action`` column marking each row as inserted, replaced or kept.
    """
    output = output or new_scratch_path(spark, "backfill_candles")
    stored_df = read_table(spark, data_dir, "stored_candles")
    computed_df = checkpoint_dataframe(
        build_candles(read_table(spark, data_dir, "raw_trades"))
    )
    has_volume = F.col("volume") != 0
    write_once(computed_df.where(~has_volume), output, "rejected_candles")
    table = candle_table.create_candle_table(f"{output}/candles", stored_df)
    table.upsert(computed_df.where(has_volume))

    join_keys = list(CANDLE_KEY)
    actions_df = (
        computed_df.where(has_volume)
        .join(
            stored_df.select(*join_keys, F.lit("replaced").alias("action")),
            join_keys,
            "left",
        )
        .select(*join_keys, F.coalesce("action", F.lit("inserted")).alias("action"))
    )
    merged_df = table.read().select(*CANDLE_SCHEMA.names)
    return merged_df.join(actions_df, join_keys, "left").fillna("kept", "action")


BACKFILL_CANDLES_SQL = f"""
WITH computed AS (SELECT * FROM {candles_sql(USABLE_TRADES)} WHERE volume <> 0)
SELECT computed.*, if(stored_candles.symbol IS NULL, 'inserted', 'replaced') AS action
FROM computed LEFT JOIN stored_candles USING (symbol, window_start)
UNION ALL
SELECT *, 'kept' FROM stored_candles ANTI JOIN computed USING (symbol, window_start)
"""


def reconcile_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored candles with those recomputed from trades over their common time range."""
    computed_df = build_candles(read_table(spark, data_dir, "raw_trades")).where(
        F.col("volume") != 0
    )
    stored_df = read_table(spark, data_dir, "stored_candles")
    return audits.reconcile_candles(stored_df, checkpoint_dataframe(computed_df))


RECONCILE_CANDLES_SQL = f"""
WITH computed AS (SELECT * FROM {candles_sql(USABLE_TRADES)} WHERE volume <> 0)
SELECT symbol, window_start,
       CASE WHEN s.close IS NULL THEN 'missing' WHEN c.close IS NULL THEN 'extra'
            WHEN s.window_end = c.window_end AND s.trade_count = c.trade_count
             AND abs(s.vwap - c.vwap) <= 1e-9 * abs(c.vwap)
             AND abs(s.volume - c.volume) <= 1e-9 * abs(c.volume)
             AND abs(s.open - c.open) <= 1e-9 * abs(c.open)
             AND abs(s.high - c.high) <= 1e-9 * abs(c.high)
             AND abs(s.low - c.low) <= 1e-9 * abs(c.low)
             AND abs(s.close - c.close) <= 1e-9 * abs(c.close) THEN 'equal'
            ELSE 'different' END AS status,
       s.trade_count AS stored_count, c.trade_count AS computed_count,
       s.close AS stored_close, c.close AS computed_close
FROM stored_candles s FULL JOIN computed c USING (symbol, window_start)
WHERE window_start >= (SELECT min(window_start) FROM computed)
  AND window_start >= (SELECT min(window_start) FROM stored_candles)
  AND window_start <= (SELECT max(window_start) FROM computed)
  AND window_start <= (SELECT max(window_start) FROM stored_candles)
"""


def audit_stored_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality violations in stored candles that table constraints do not catch."""
    return audits.find_invalid_candles(read_table(spark, data_dir, "stored_candles"))


AUDIT_STORED_CANDLES_SQL = f"""
SELECT * FROM (
    SELECT symbol, window_start, unnest(if({IS_FINITE_CANDLE}, [
        if(epoch_us(window_start) % 10000000 <> 0
           OR epoch_us(window_end) - epoch_us(window_start) <> 10000000, 'window', NULL),
        if(open <= 0 OR high <= 0 OR low <= 0 OR close <= 0, 'price', NULL),
        if(open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high, 'range', NULL),
        if(greatest(low - vwap, vwap - high) > 1e-9 * abs(vwap), 'vwap', NULL),
        if(volume <= 0 OR trade_count <= 0, 'activity', NULL)], ['not_finite'])) AS rule
    FROM stored_candles)
WHERE rule IS NOT NULL
"""


def expire_old_candles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply three-day retention to a copy of the stored table, rolling up older candles by hour.

    Returns the union of the recent and hourly history tables, distinguished by ``tier``.
    """
    output = output or new_scratch_path(spark, "expire_old_candles")
    stored_df = read_table(spark, data_dir, "stored_candles")
    table = candle_table.create_candle_table(f"{output}/candles", stored_df)
    history_table = candle_table.open_history_table(spark, f"{output}/history")
    candle_table.expire_candles(table, history_table)

    def add_tier(tier: str, df: DataFrame) -> DataFrame:
        return df.select(
            F.lit(tier).alias("tier"), *candle_table.HOURLY_CANDLE_SCHEMA.names
        )

    recent_df = table.read().withColumn("candles", F.lit(1))
    return add_tier("recent", recent_df).union(add_tier("hourly", history_table.read()))


EXPIRE_OLD_CANDLES_SQL = f"""
WITH first_kept AS (SELECT max({WINDOW_DATE}) - 2 FROM stored_candles)
SELECT 'recent' AS tier, {CANDLE_COLUMNS}, 1::BIGINT AS candles
FROM stored_candles WHERE {WINDOW_DATE} >= (FROM first_kept)
UNION ALL
SELECT 'hourly', symbol, {period("window_start", 3600)} AS hour_start,
       hour_start + INTERVAL 1 HOUR, {ROLLUP_AGGREGATES}
FROM {FINITE_CANDLES} WHERE {WINDOW_DATE} < (FROM first_kept) GROUP BY 1, 2, 3
"""
