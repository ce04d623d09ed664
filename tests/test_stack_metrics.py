"""Tests for stack metric samples: timestamp coverage and the number of samples per task."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.builders import micros, to_dataframe
from tests.compare import to_sorted_tuples
from tickloom.functions.health import CONSUMED, PUBLISHED
from tickloom.operators import stack_metrics
from tickloom.operators.stack_metrics import consumer_samples, producer_samples
from tickloom.schemas import (
    CONNECTION_EVENTS_SCHEMA,
    FLUSH_LOG_SCHEMA,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from tickloom.sources.sample_table import open_sample_table

FRAME_COUNTS = build_schema(
    instance=STRING, ts=TIMESTAMP, published=LONG, parse_errors=LONG
)


def make_batch(batch_id: int, seconds: float, **overrides) -> dict:
    return {
        "batch_id": batch_id,
        "instance": "one",
        "run_id": 1,
        "ts": micros(seconds),
        "consumed": 1,
    } | overrides


def get_metric_values(samples_df, metric: str) -> list[tuple]:
    return to_sorted_tuples(
        samples_df.where(F.col("metric") == metric).select("ts", "value")
    )


def make_constant_samples(value: float, start_s: int, end_s: int) -> list[tuple]:
    return [(micros(seconds), value) for seconds in range(start_s, end_s + 1, 5)]


def test_forward_fills_until_next_record_for_up_to_one_minute(spark):
    times = (3580, 3609, 3610, 3670, 7190, 20_000)
    rows = [
        {"instance": "one", "ts": micros(seconds), "published": 1} for seconds in times
    ]
    samples_df = producer_samples(
        to_dataframe(spark, FRAME_COUNTS, rows),
        to_dataframe(spark, CONNECTION_EVENTS_SCHEMA, []),
    )

    assert get_metric_values(samples_df, PUBLISHED) == [
        *make_constant_samples(1, 3580, 3605),
        *make_constant_samples(3, 3610, 3665),
        *make_constant_samples(4, 3670, 3725),
        *make_constant_samples(5, 7190, 7245),
        *make_constant_samples(6, 20_000, 20_055),
    ]


def test_consumer_samples_handle_nulls_duplicates_and_out_of_order_timestamps(spark):
    rows = [
        make_batch(1, 0, ts=None),
        make_batch(2, 0),
        make_batch(2, 0),
        make_batch(3, 20, consumed=None),
        make_batch(4, 10),
        make_batch(5, 30, instance=None),
    ]
    samples_df = consumer_samples(to_dataframe(spark, FLUSH_LOG_SCHEMA, rows))

    assert get_metric_values(samples_df, CONSUMED) == [
        (None, 1),
        *make_constant_samples(2, 0, 5),
        *make_constant_samples(3, 10, 75),
    ]


def test_scans_only_intervals_with_records(spark, monkeypatch):
    original_scan, row_counts = stack_metrics.scan, []

    def scan_spy(df, *args, **kwargs):
        row_counts.append(df.count())
        return original_scan(df, *args, **kwargs)

    monkeypatch.setattr(stack_metrics, "scan", scan_spy)
    samples_df = consumer_samples(
        to_dataframe(spark, FLUSH_LOG_SCHEMA, [make_batch(1, 0), make_batch(2, 600)])
    )

    assert len(get_metric_values(samples_df, CONSUMED)) == 24
    assert max(row_counts) == 2


def test_skewed_instance_and_date_are_split_into_bounded_sorted_files(spark, folder):
    rows = [make_batch(minute, 60 * minute) for minute in range(24 * 60)]
    table = open_sample_table(spark, folder)
    table.overwrite(consumer_samples(to_dataframe(spark, FLUSH_LOG_SCHEMA, rows)))

    files = [pq.read_table(path).to_pydict() for path in table.read().inputFiles()]
    first_file, second_file = sorted(files, key=lambda file: min(file["ts"]))
    assert max(first_file["ts"]) < min(second_file["ts"])
    assert len(first_file["ts"]) + len(second_file["ts"]) == 18 * 12 * len(rows)
    for file in files:
        sort_keys = list(zip(file["metric"], file["ts"]))
        assert len(sort_keys) <= stack_metrics.TASK_SAMPLES and sort_keys == sorted(
            sort_keys
        )
