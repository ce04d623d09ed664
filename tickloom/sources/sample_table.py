"""A table of metric samples that is refreshed while dashboards read it."""

from pyspark.sql import SparkSession

from tickloom.functions.times import utc_date
from tickloom.schemas import METRIC_SAMPLES_SCHEMA
from tickloom.sources.keyed_table import KeyedTable


def open_sample_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the sample table, partitioned by UTC date and sorted by metric and time for data skipping.

    Writes preserve the input partitioning, so each input partition should cover a short time
    range, like those produced by :mod:`tickloom.operators.stack_metrics`.
    """
    key = ["metric", "ts", "service", "instance", "le"]
    partition_by = {"sample_date": utc_date("ts")}
    return KeyedTable(
        spark, path, METRIC_SAMPLES_SCHEMA, key, partition_by, rebalance=False
    )
