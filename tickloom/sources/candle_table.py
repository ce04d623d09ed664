"""Partitioning, constraints and retention for the candle table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tickloom.functions.market import is_finite_candle, rollup_aggregates
from tickloom.functions.times import HOUR, period_start, add_seconds, utc_date, utc_hour
from tickloom.operators.audits import constraint_violations
from tickloom.schemas import CANDLE_SCHEMA, CANDLE_KEY, LONG, build_schema
from tickloom.session import checkpoint_dataframe
from tickloom.sources.keyed_table import KeyedTable

RECENT_DAYS = 3

# Candles read from the log store their offset, so a row with a lower offset cannot overwrite them.
STORED_CANDLE_SCHEMA = build_schema(
    StructType(
        [StructField(c.name, c.dataType, nullable=False) for c in CANDLE_SCHEMA]
    ),
    log_offset=LONG,
)
HOURLY_CANDLE_SCHEMA = build_schema(CANDLE_SCHEMA, candles=LONG)


class ConstraintError(ValueError):
    """Raised when candles contain nulls or duplicate keys."""


def open_candle_table(
    spark: SparkSession,
    path: str,
    schema: StructType = STORED_CANDLE_SCHEMA,
    time_col: str = "window_start",
    hourly: bool = True,
) -> KeyedTable:
    """Open a candle table keyed by symbol and ``time_col`` and partitioned by UTC date.

    With ``hourly``, it is also partitioned by hour, so a streaming upsert scans an hour rather
    than a full day. A non-empty table keeps its existing partitioning.
    """
    date_spec = {"window_date": utc_date(time_col)}
    revision = "log_offset" if "log_offset" in schema.names else None
    by_date, by_hour = (
        KeyedTable(
            spark, path, schema, ["symbol", time_col], partition_by, revision=revision
        )
        for partition_by in (date_spec, date_spec | {"window_hour": utc_hour(time_col)})
    )
    if partitions := by_date.partitions():
        hourly = "window_hour=" in partitions[0]
    return by_hour if hourly else by_date


def open_history_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of hourly rollups of expired candles, each with a checksum of its inputs."""
    partition_by = {"window_date": utc_date("window_start")}
    return KeyedTable(
        spark,
        path,
        build_schema(HOURLY_CANDLE_SCHEMA, checksum=LONG),
        CANDLE_KEY,
        partition_by,
    )


def open_late_candle_table(history: KeyedTable) -> KeyedTable:
    """Open the table of unaggregated candles that expired after their hour was rolled up."""
    return open_candle_table(history.spark, f"{history.path}/late", hourly=False)


def create_candle_table(
    path: str, candles: DataFrame, hourly: bool = False
) -> KeyedTable:
    """Open the table at ``path``, initialising it with ``candles`` if it does not exist."""
    table = open_candle_table(candles.sparkSession, path, hourly=hourly)
    if not table.exists():
        sample_violations = constraint_violations(candles).take(3)
        if sample_violations:
            raise ConstraintError(
                f"nulls or repeated keys, such as {sample_violations}"
            )
        table.overwrite(candles)
    return table


def expire_candles(
    table: KeyedTable, history: KeyedTable, retention_days: int = RECENT_DAYS
) -> int:
    """Roll up and drop all but the last ``retention_days`` calendar days; return the late count.

    Each hour is written to ``history`` only once. A late candle may be new or may correct one
    that is already aggregated, so it goes to :func:`open_late_candle_table` instead. Partitions
    are dropped last, so a run that fails earlier is safe to retry: the checksums identify the
    rollups it has already written.
    """
    if retention_days < 1:
        raise ValueError(
            "the latest day is still being written, so keep_days must be at least 1"
        )
    dates = table.dates()
    if not dates or (dates[-1] - dates[0]).days < retention_days:
        return 0
    last_expired = dates[-1] - timedelta(days=retention_days)
    expired_df = table.read(last=last_expired).where(is_finite_candle())
    expired_df = expired_df.withColumn("hour", period_start("window_start", HOUR))
    rollups_df = checkpoint_dataframe(
        expired_df.groupBy("symbol", "hour")
        .agg(
            *rollup_aggregates(),
            F.bit_xor(F.xxhash64(*CANDLE_SCHEMA.names)).alias("checksum"),
        )
        .withColumns(
            {"window_start": F.col("hour"), "window_end": add_seconds("hour", HOUR)}
        )
    )
    existing_df = history.read(dates[0], last_expired)
    existing_df = existing_df.select(*history.key, F.col("checksum").alias("known"))
    changed_df = rollups_df.join(existing_df, history.key).where(
        F.col("checksum") != F.col("known")
    )

    late_count = open_late_candle_table(history).upsert(
        expired_df.join(changed_df, ["symbol", "hour"], "left_semi")
    )
    history.upsert(rollups_df.join(existing_df, history.key, "left_anti"))
    table.drop_before(last_expired + timedelta(days=1))
    return late_count
