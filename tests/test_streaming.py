"""Streaming jobs across batches, stops and made-up crashes."""

import threading
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    make_frame_json,
    make_frame_rows,
    append_parquet_file,
    make_log_rows,
    make_message_json,
    micros,
    millis,
    sample,
    trade,
)
from tests.compare import records, to_sorted_tuples
from tickloom.operators.deliveries import delivery_counts
from tickloom.schemas import (
    CANDLE_MESSAGES_SCHEMA,
    FEED_FRAMES_SCHEMA,
    METRIC_SAMPLES_SCHEMA,
    METRIC_SCRAPES_SCHEMA,
    RAW_TRADES_SCHEMA,
    TRADE_PAYLOADS_SCHEMA,
)
from tickloom.sources.candle_table import open_candle_table
from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.logs import ParquetLog
from tickloom.streaming import alerts, ingest, live, metrics, windows
from tickloom.streaming.first_deliveries import (
    build_deduplication_job,
    open_dedup_state_table,
)
from tickloom.streaming.runtime import Job, drain, serve


class StreamSourceWriter:
    """A Parquet streaming source that tests write to one micro-batch at a time."""

    def __init__(self, spark, folder: str, schema):
        self.path, self.schema = f"{folder}/inbox", schema
        self.stream = ParquetLog(self.path).stream(spark, schema)

    def feed(self, job: Job | list[Job], *batches: list[dict]) -> None:
        for rows in batches:
            append_parquet_file(self.path, self.schema, rows)
            drain(*(job if isinstance(job, list) else [job]))


@pytest.fixture
def trades(spark, folder) -> StreamSourceWriter:
    return StreamSourceWriter(spark, folder, RAW_TRADES_SCHEMA)


@pytest.fixture
def feed_with_crash(monkeypatch) -> Callable:
    """Feed a batch, inject a failure right after the given method returns, and restart the job."""

    def feed(
        source: StreamSourceWriter,
        job: Job,
        rows: list[dict],
        target_cls: type,
        method_name: str,
    ) -> None:
        original_method = getattr(target_cls, method_name)

        def call_then_crash(*args):
            original_method(*args)
            raise OSError("made-up crash")

        with monkeypatch.context() as patch:
            patch.setattr(target_cls, method_name, call_then_crash)
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                source.feed(job, rows)
        drain(job)

    return feed


def test_stop_keeps_windows_open_and_idle_run_is_noop(
    spark, trades, folder, feed_with_crash
):
    table = open_candle_table(spark, f"{folder}/candles")
    job = windows.build_candle_table_job(trades.stream, table, folder)

    trades.feed(job, [trade(1, 1, 100.0)])
    assert table.read().isEmpty()
    feed_with_crash(
        trades, job, [trade(2, 9, 102.0), trade(3, 15, 1.0)], KeyedTable, "upsert"
    )
    files = table.read().inputFiles()
    drain(job)

    assert table.read().inputFiles() == files
    assert to_sorted_tuples(table.read().select("trade_count", "open", "close")) == [
        (2, 100, 102)
    ]


def test_ingest_does_not_duplicate_frames_after_crash(spark, folder, feed_with_crash):
    source = StreamSourceWriter(spark, folder, FEED_FRAMES_SCHEMA)
    log = ParquetLog(f"{folder}/trades")
    job = ingest.build_ingest_job(source.stream, log, folder)

    source.feed(job, make_frame_rows(make_frame_json(), "{}"))
    feed_with_crash(
        source,
        job,
        make_frame_rows("{", make_frame_json(), first_id=3),
        ParquetLog,
        "append",
    )

    assert to_sorted_tuples(
        log.read(spark, TRADE_PAYLOADS_SCHEMA).select("log_offset")
    ) == [(1,), (4,)]
    rejected_df = ParquetLog(f"{folder}/rejected_frames").read(
        spark, FEED_FRAMES_SCHEMA
    )
    assert to_sorted_tuples(rejected_df.select("frame_id", "frame")) == [(3, "{")]
    assert to_sorted_tuples(ingest.read_batch_counts(spark, folder)) == [
        (0, 1, 1, 0),
        (1, 1, 0, 1),
    ]


def test_serve_propagates_job_failure(spark, trades, folder):
    append_parquet_file(trades.path, RAW_TRADES_SCHEMA, [trade(1, 0, 1.0)])
    failing_writer = trades.stream.writeStream.foreachBatch(lambda *_: 1 / 0)

    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        serve(Job(spark, failing_writer, folder), stop=threading.Event())
    assert spark.streams.active == []


def test_late_trade_revises_candle_exactly_once(spark, trades, folder, feed_with_crash):
    job = live.build_revised_candles_job(trades.stream, folder)

    def read_candle_values() -> list[tuple]:
        return [
            row[3:]
            for row in to_sorted_tuples(live.read_revised_candles(spark, folder))
        ]

    trades.feed(job, [trade(1, 1, 100.0, 0.0), trade(2, 90_000, 7.0)])
    assert read_candle_values() == [(7, 1, 1, 7, 7, 7, 7)]
    feed_with_crash(trades, job, [trade(3, 0, 90.0, 2.0)], KeyedTable, "merge")
    assert read_candle_values() == [(90, 2, 2, 100, 100, 90, 90), (7, 1, 1, 7, 7, 7, 7)]


def test_minute_rollup_excludes_superseded_candle(spark, folder, feed_with_crash):
    source = StreamSourceWriter(spark, folder, CANDLE_MESSAGES_SCHEMA)
    job = live.build_minute_rollup_job(source.stream, folder)

    source.feed(
        job,
        make_log_rows(
            "message", make_message_json(0, 5.0), make_message_json(10, 900.0)
        ),
    )
    correction = make_log_rows("message", make_message_json(10, 6.0), first_offset=3)
    feed_with_crash(source, job, correction, KeyedTable, "merge")

    assert to_sorted_tuples(live.read_minute_candles(spark, folder)) == [
        ("AAAUSD", micros(0), 5.5, 2, 2, 5, 6, 5, 6, 2)
    ]


def test_ticker_keeps_latest_price_when_trades_arrive_out_of_order(
    spark, trades, folder
):
    job = live.build_ticker_job(trades.stream, folder)
    trades.feed(job, [trade(1, -5, 1.0), trade(2, 30, 20.0)])
    trades.feed(job, [trade(3, 9, 10.0), trade(4, -1, 99.0)])

    (row,) = to_sorted_tuples(live.read_ticker(spark, folder))
    assert row[2:] == (20, millis(30), 10, 20, 10, 2, 2)


def test_dedup_refreshes_state_ttl_on_every_delivery(
    spark, trades, folder, feed_with_crash
):
    log = ParquetLog(f"{folder}/clean")
    job = build_deduplication_job(trades.stream, log, folder)

    def make_duplicate(offset: int, seconds: float) -> dict:
        return trade(offset, 0, 1.0, agg_trade_id=1, appended_at=micros(seconds))

    trades.feed(
        job,
        [make_duplicate(1, 0), trade(2, 0, 1.0), trade(3, 600, 1.0)],
        [make_duplicate(4, 600)],
    )
    feed_with_crash(
        trades,
        job,
        [make_duplicate(5, 1200), make_duplicate(6, 1800.000001)],
        ParquetLog,
        "append",
    )

    assert to_sorted_tuples(
        log.read(spark, RAW_TRADES_SCHEMA).select("log_offset")
    ) == [(1,), (2,), (3,), (6,)]
    state_df = (
        open_dedup_state_table(spark, folder)
        .read()
        .select("symbol", "agg_trade_id", "last_seen")
    )
    assert to_sorted_tuples(state_df) == [("AAAUSD", 1, micros(1800.000001))]


def test_dedup_writes_only_current_batch_ids_to_state(spark, trades, folder):
    job = build_deduplication_job(trades.stream, ParquetLog(f"{folder}/clean"), folder)
    trades.feed(job, [trade(1, 0, 1.0), trade(2, 1, 1.0)])
    files_before = set(open_dedup_state_table(spark, folder).read().inputFiles())
    trades.feed(job, [trade(3, 2, 1.0)])

    added_files = (
        set(open_dedup_state_table(spark, folder).read().inputFiles()) ^ files_before
    )
    assert to_sorted_tuples(
        spark.read.parquet(*added_files).select("agg_trade_id")
    ) == [(3,)]


def test_dedup_avoids_reaggregation_and_joins_state_only_for_short_span_batches(
    trades, folder, monkeypatch
):
    def capture_append_plans(sink_cls: type) -> list[str]:
        original_append, plans = sink_cls.append, []

        def spy(sink, df, batch_id):
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
            original_append(sink, df, batch_id)

        monkeypatch.setattr(sink_cls, "append", spy)
        return plans

    output_plans = capture_append_plans(ParquetLog)
    state_plans = capture_append_plans(KeyedTable)
    job = build_deduplication_job(trades.stream, ParquetLog(f"{folder}/clean"), folder)
    short_span_batch = [trade(2, 1, 1.0), trade(3, 2, 1.0)]
    long_span_batch = [trade(4, 3, 1.0), trade(5, 900, 1.0)]
    trades.feed(job, [trade(1, 0, 1.0)], short_span_batch, long_span_batch)

    assert [plan.count("InMemoryRelation") for plan in output_plans] == [1, 2, 1]
    assert [plan.split()[0] for plan in state_plans] == ["Project"] * 3


@pytest.mark.parametrize("last_s", [1001, 2000])
def test_dedup_uses_latest_state_entry_per_id(spark, trades, folder, last_s):
    log = ParquetLog(f"{folder}/clean")
    trades.feed(
        build_deduplication_job(trades.stream, log, folder),
        [trade(1, 0, 1.0)],
        [
            trade(2, 500, 1.0, agg_trade_id=1),
            *(trade(n, 500, 1.0) for n in range(3, 50)),
        ],
        [trade(50, 1000, 1.0, agg_trade_id=1), trade(51, last_s, 1.0)],
    )

    output_offsets = to_sorted_tuples(
        log.read(spark, RAW_TRADES_SCHEMA).select("log_offset")
    )
    assert output_offsets == [(n,) for n in (1, *range(3, 50), 51)]


@pytest.mark.parametrize("last_s", [1211, 2000])
def test_dedup_handles_exact_duplicates_nulls_and_empty_batch(
    spark, trades, folder, last_s
):
    def make_null_key_trades(offset: int, seconds: float) -> list[dict]:
        null_symbol_trade = trade(offset, seconds, 1.0, symbol=None, agg_trade_id=1)
        return [null_symbol_trade, trade(offset + 1, seconds, 1.0, agg_trade_id=None)]

    log = ParquetLog(f"{folder}/clean")
    trades.feed(
        build_deduplication_job(trades.stream, log, folder),
        [
            *[trade(1, 590, 1.0)] * 2,
            trade(2, 610, 1.0, agg_trade_id=1),
            *make_null_key_trades(3, 610),
        ],
        [],
        [trade(5, 0, 1.0, appended_at=None)],
        [
            trade(6, 1210, 1.0, agg_trade_id=1),
            *make_null_key_trades(7, 1210),
            trade(9, last_s, 1.0),
        ],
    )

    output_offsets = to_sorted_tuples(
        log.read(spark, RAW_TRADES_SCHEMA).select("log_offset")
    )
    assert output_offsets == [(1,), (3,), (4,), (7,), (8,), (9,)]


def test_alert_cooldown_persists_across_batches(spark, trades, folder, feed_with_crash):
    log = ParquetLog(f"{folder}/alerts")
    job = alerts.build_price_alerts_job(trades.stream, log, folder)

    trades.feed(job, [trade(1, 0, 100.0)], [trade(2, 10, 101.0), trade(3, 40, 200.0)])
    next_batch = [trade(4, 69.999, 100.0), trade(5, 70, 99.0), trade(6, 500, 99.1)]
    feed_with_crash(trades, job, next_batch, ParquetLog, "append")

    alerts_df = log.read(spark, alerts.ALERT_SCHEMA).select(
        "log_offset", "previous_price"
    )
    assert to_sorted_tuples(alerts_df) == [(2, 100), (5, 100)]


def test_burst_spans_gaps_up_to_five_seconds(spark, trades, folder):
    log = ParquetLog(f"{folder}/bursts")
    job = windows.build_trade_bursts_job(trades.stream, log, folder)
    watermark_trade = trade(4, 20.001, 1.0, symbol="OTHER")
    trades.feed(
        job,
        [trade(1, 0, 1.0)],
        [trade(2, 5, 1.0), trade(3, 10.001, 1.0), watermark_trade],
    )

    bursts_df = log.read(spark, windows.BURST_SCHEMA).select(
        "start_time", "trade_count"
    )
    assert to_sorted_tuples(bursts_df) == [(millis(0), 2), (millis(10.001), 1)]


def test_counter_totals_handle_resets_late_samples_and_replays(
    spark, folder, feed_with_crash
):
    source = StreamSourceWriter(spark, folder, METRIC_SAMPLES_SCHEMA)
    job = metrics.build_counter_totals_job(source.stream, folder)

    def make_samples(values: dict) -> list[dict]:
        return [
            sample(seconds, value, "things_total") for seconds, value in values.items()
        ]

    source.feed(job, make_samples({0: 50, 5: 7}))
    feed_with_crash(
        source, job, make_samples({0: 50, 5: 7, 10: 2, 15: 3}), KeyedTable, "merge"
    )

    assert [
        row[2:] for row in to_sorted_tuples(metrics.read_counter_totals(spark, folder))
    ] == [(micros(15), 3, 2, 60)]


def test_records_failed_scrapes_and_partitions_samples_by_date(spark, folder):
    source = StreamSourceWriter(spark, folder, METRIC_SCRAPES_SCHEMA)
    scrapes = [
        {
            "scrape_id": n,
            "job_name": "producer",
            "instance": "one",
            "scraped_at": micros(n - 1),
        }
        | {"body": body}
        for n, body in enumerate(
            ["up 1\n", None, "up 1", "up 1\n<html>\n", "", "up 2\n"]
        )
    ]
    table_path = f"{folder}/samples"
    source.feed(
        metrics.build_collection_jobs(source.stream, table_path, folder),
        scrapes[:3],
        scrapes[3:],
    )

    assert to_sorted_tuples(
        metrics.read_collected_samples(spark, table_path).select("value")
    ) == [(1,), (2,)]
    assert len(list(Path(table_path).glob("sample_date=*"))) == 2
    failed_df = spark.read.parquet(f"{folder}/failed_scrapes").select(
        "scrape_id", "fault"
    )
    assert to_sorted_tuples(failed_df) == [
        (1, "no_answer"),
        (2, "cut_short"),
        (3, "bad_line"),
    ]
