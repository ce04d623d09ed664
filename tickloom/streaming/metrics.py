"""Parse metric scrapes into the sample table and aggregate counters into lifetime totals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.health import is_finite_non_bucket_sample
from tickloom.functions.times import utc_date
from tickloom.operators.metric_history import is_reset, with_previous_sample
from tickloom.operators.metric_pages import failed_scrapes, parse_page_samples
from tickloom.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    METRIC_SAMPLES_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from tickloom.sources.files import Folder
from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.logs import ParquetLog
from tickloom.streaming.runtime import Job

COLLECTED_SAMPLE_SCHEMA = build_schema(
    build_schema(scrape_id=LONG, line_no=INT), METRIC_SAMPLES_SCHEMA, sample_date=DATE
)

_SERIES_KEY = ["instance", "metric"]
_COUNTER_TOTAL_SCHEMA = build_schema(
    instance=STRING,
    metric=STRING,
    last_ts=TIMESTAMP,
    current_value=DOUBLE,
    resets=LONG,
    lifetime_total=DOUBLE,
)


def build_collection_jobs(
    scrapes: DataFrame, samples_path: str, folder: str
) -> list[Job]:
    """Append samples to ``sample_table`` by date, and failures to ``<folder>/failed_scrapes``."""
    spark = scrapes.sparkSession
    samples = parse_page_samples(scrapes).withColumn("sample_date", utc_date("ts"))
    sample_sink = ParquetLog(samples_path).sink(samples).partitionBy("sample_date")
    failure_sink = ParquetLog(f"{folder}/failed_scrapes").sink(failed_scrapes(scrapes))
    return [
        Job(spark, sample_sink, f"{folder}/parse"),
        Job(spark, failure_sink, f"{folder}/audit"),
    ]


def read_collected_samples(spark: SparkSession, samples_path: str) -> DataFrame:
    """Read the samples written by :func:`build_collection_jobs`, with their scrape id and line number."""
    Folder(spark, samples_path).create()
    return spark.read.schema(COLLECTED_SAMPLE_SCHEMA).parquet(samples_path)


def is_tracked_counter() -> Column:
    """Return a predicate that matches message and error counter samples."""
    return is_finite_non_bucket_sample() & F.col("metric").endswith("_total")


def build_counter_totals_job(samples: DataFrame, folder: str) -> Job:
    """Build a job that accumulates each ``_total`` counter across process restarts.

    Batches must arrive in time order; a sample is skipped unless it is newer than the last one
    processed for its series.
    """
    table = _open_totals_table(samples.sparkSession, folder)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not table.has_applied(batch_id):
            table.upsert(_compute_updated_totals(table.read(), batch), batch_id)

    counters = samples.where(is_tracked_counter())
    return Job.for_each_batch(counters, process_batch, folder)


def read_counter_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Read the totals maintained by :func:`build_counter_totals_job`."""
    return _open_totals_table(spark, folder).read()


def _open_totals_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/totals", _COUNTER_TOTAL_SCHEMA, _SERIES_KEY)


def _compute_updated_totals(totals: DataFrame, samples: DataFrame) -> DataFrame:
    """Return updated totals for the series that have new samples."""
    new_samples = samples.join(totals, _SERIES_KEY, "left").where(
        F.col("last_ts").isNull() | (F.col("ts") > F.col("last_ts"))
    )
    batch_stats = (
        with_previous_sample(new_samples)
        .groupBy(*_SERIES_KEY)
        .agg(
            F.max("ts").alias("ts"),
            F.min_by("value", "ts").alias("first_value"),
            F.max_by("value", "ts").alias("last_value"),
            F.count_if(is_reset()).alias("drops"),
            F.sum(F.when(is_reset(), F.col("value_before")).otherwise(0.0)).alias(
                "lost"
            ),
        )
    )
    reset_between_batches = F.coalesce(
        F.col("first_value") < F.col("current_value"), F.lit(False)
    )
    lifetime_total = F.col("lifetime_total")
    pre_reset_total = F.when(reset_between_batches, lifetime_total).otherwise(
        lifetime_total - F.col("current_value")
    )
    return batch_stats.join(totals, _SERIES_KEY, "left").select(
        *_SERIES_KEY,
        F.col("ts").alias("last_ts"),
        F.col("last_value").alias("current_value"),
        (
            F.zeroifnull("resets") + reset_between_batches.cast("int") + F.col("drops")
        ).alias("resets"),
        (F.zeroifnull(pre_reset_total) + F.col("lost") + F.col("last_value")).alias(
            "lifetime_total"
        ),
    )
