"""Tests that service output is independent of batch size, file size and file modification time."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from tests.builders import (
    candle,
    make_frame_json,
    append_parquet_file,
    make_log_rows,
    make_message_json,
    to_dataframe,
)
from tests.compare import records, to_sorted_tuples
from tickloom.plans.health import health_dashboard
from tickloom.schemas import (
    CANDLE_SCHEMA,
    CANDLE_MESSAGES_SCHEMA,
    TRADE_PAYLOADS_SCHEMA,
)
from tickloom.session import configured
from tickloom.sources.candle_table import open_candle_table, create_candle_table
from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.logs import TextLog
from tickloom.sources.sample_table import open_sample_table
from tickloom.streaming import backlog
from tickloom.streaming.runtime import drain
from tickloom.streaming.services import SERVICES, Settings
from tickloom.streaming.stack import read_stage_metrics

BASE_MTIME = 1_704_067_200


@pytest.fixture
def run(spark, folder):
    def run_service(name: str, source: str, target: str, **settings) -> None:
        drain(
            *SERVICES[name](
                Settings(spark, source, f"{folder}/job", target, **settings)
            )
        )

    return run_service


def write_with_decreasing_mtimes(path: str, schema, *files: list[dict]) -> None:
    for age, rows in enumerate(files):
        append_parquet_file(f"{path}/{age}", schema, rows)
        os.utime(next(Path(path, str(age)).iterdir()), (0, BASE_MTIME - age))


def write_lines(
    path: str, filename: str, lines: list[str], mtime: int = BASE_MTIME
) -> None:
    Path(path).mkdir(exist_ok=True)
    Path(path, filename).write_text("\n".join(lines))
    os.utime(Path(path, filename), (0, mtime))


def read_close_prices(spark, path: str) -> list[float]:
    candles_df = open_candle_table(spark, path).read().select("window_start", "close")
    return [close for _, close in to_sorted_tuples(candles_df)]


def test_text_files_with_equal_mtime_are_ordered_by_arrival_then_path(
    spark, run, folder
):
    write_lines(
        f"{folder}/in",
        "001.txt",
        [make_message_json(0, 3.0), make_message_json(10, 4.0)],
    )
    write_lines(
        f"{folder}/in",
        "000.txt",
        [make_message_json(0, 1.0), make_message_json(0, 2.0)],
    )
    run("store", f"text:{folder}/in", f"{folder}/table")
    assert read_close_prices(spark, f"{folder}/table") == [3, 4]

    write_lines(f"{folder}/in", "0.txt", [make_message_json(10, 5.0)])
    run("store", f"text:{folder}/in", f"{folder}/table")
    assert read_close_prices(spark, f"{folder}/table") == [3, 5]


def test_text_log_offsets_follow_line_order_across_partitions(spark, folder):
    line_count = 2**19 + 10
    write_lines(folder, "a.txt", [str(n) for n in range(line_count)])
    write_lines(folder, "b.txt", [str(line_count)])
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "256k"}):
        lines_df = TextLog(folder).read(spark, CANDLE_MESSAGES_SCHEMA)

    assert (
        lines_df.where(F.col("log_offset") == F.col("message").cast("long")).count()
        == line_count + 1
    )


def test_stack_processes_all_records_and_reports_to_health_dashboard(
    spark, run, folder
):
    for age, filename in enumerate("ba"):
        frames = [make_frame_json(20 * n) for n in range(3 - 3 * age, 6 - 3 * age)]
        write_lines(f"{folder}/in", filename, frames, BASE_MTIME - 10 * age)
    run("stack", f"text:{folder}/in", f"{folder}/table", batch_size=3)
    assert len(read_close_prices(spark, f"{folder}/table")) == 5

    samples_df = read_stage_metrics(
        spark, f"{folder}/job/ingest", f"{folder}/job/store"
    )
    table = open_sample_table(spark, f"{folder}/metric_samples.parquet")
    table.overwrite(samples_df)
    totals = dict(to_sorted_tuples(table.read().groupBy("metric").agg(F.max("value"))))
    assert totals["producer_messages_published_total"] == 6
    assert totals["consumer_rows_committed_total"] == 5

    table.overwrite(table.read().where(F.col("service") == "producer"))
    dashboard_rows = records(health_dashboard(spark, folder))
    assert any(
        row["series"] == "produced" and row["value"] > 0 for row in dashboard_rows
    )


def test_backlog_resumes_after_failed_commit(spark, run, folder, monkeypatch):
    create_candle_table(
        f"{folder}/table", to_dataframe(spark, CANDLE_SCHEMA, [candle(0)])
    )
    messages = [make_message_json(0, 1.0), "{", make_message_json(10, 2.0)]
    messages += [make_message_json(20, 3.0), make_message_json(20, 4.0), None]
    rows = make_log_rows("message", *messages)
    write_with_decreasing_mtimes(
        f"{folder}/in", CANDLE_MESSAGES_SCHEMA, rows[:4], rows[4:]
    )
    original_upsert = KeyedTable.upsert
    outcomes = [OSError("made-up crash"), None]

    def flaky_upsert(table, updates_df):
        original_upsert(table, updates_df)
        if outcomes and (error := outcomes.pop()):
            raise error

    monkeypatch.setattr(KeyedTable, "upsert", flaky_upsert)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run("catch_up", f"{folder}/in", f"{folder}/table", ledger_batch_rows=2)
    assert backlog.read_ledger(spark, f"{folder}/job").count() == 1
    run("catch_up", f"{folder}/in", f"{folder}/table", ledger_batch_rows=2)

    assert read_close_prices(spark, f"{folder}/table") == [1, 2, 4]
    assert to_sorted_tuples(backlog.read_ledger(spark, f"{folder}/job")) == [
        (1, 1, 3, 3, 1, 2, 1, 1, 2),
        (2, 4, 5, 2, 0, 2, 1, 0, 3),
        (3, 6, 6, 1, 1, 0, 0, 0, 3),
    ]
