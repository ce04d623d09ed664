"""End-to-end CLI tests, from synthetic feed frames to chart output."""

import os
import shutil
from pathlib import Path

import pytest
from tests.builders import candle, make_frame_json, micros, to_dataframe
from tests.compare import run_duckdb_query, to_sorted_tuples
from tickloom import catalog, cli
from tickloom.plans.feed import INGEST_FEED_SQL
from tickloom.schemas import (
    CANDLE_SCHEMA,
    CANDLE_MESSAGES_SCHEMA,
    TRADE_PAYLOADS_SCHEMA,
)
from tickloom.sources.candle_table import open_candle_table, create_candle_table
from tickloom.sources.database import CandleDatabase, build_embedded_url
from tickloom.streaming.services import SERVICES


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    return lambda command: cli.main(command.split())


def test_list_describes_every_job_and_service(run, capsys):
    run("list")
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert {name for name, _ in lines} >= {*catalog.JOBS, *SERVICES}


def test_run_prints_or_saves_job_result(spark, run, recorded, folder, capsys):
    run(f"run latest_candles --data {recorded} --rows 3")
    assert "only showing top 3 rows" in capsys.readouterr().out

    run(
        f"run create_candle_table --data {recorded} --output {folder} --save {folder}/report"
    )
    assert Path(folder, "candles").is_dir()
    assert not spark.read.parquet(f"{folder}/report").isEmpty()


@pytest.mark.parametrize("log_kind", ["text:", ""])
def test_streaming_pipeline_builds_chart_from_frames(spark, run, folder, log_kind):
    Path(folder, "frames").mkdir()
    lines = [
        make_frame_json(1, p="5"),
        make_frame_json(2, p="6"),
        "{",
        make_frame_json(20),
    ]
    Path(folder, "frames", "0.jsonl").write_text("\n".join(lines))
    candle_log = f"{log_kind}{folder}/candles"
    url = build_embedded_url(spark, f"{folder}/database")
    stages = [
        ("ingest", f"text:{folder}/frames", f"{folder}/trades"),
        ("aggregate --width 5 --delay 1", f"{folder}/trades", candle_log),
        ("store --batch-size 50", candle_log, f"{folder}/table"),
        ("store --database-table bars", candle_log, url),
    ]
    for index, (service, source, target) in enumerate(stages):
        run(
            f"stream {service} --source {source} --target {target} --folder {folder}/{index}"
        )
    chart_command = "panel ohlc --symbol AAAUSD --end 2024-01-01T01:00"
    run(f"{chart_command} --table {folder}/table --save {folder}/out")
    run(
        f"{chart_command} --table {url} --database-table bars --save {folder}/from_database"
    )
    run(f"panel symbols --table {url} --database-table bars --save {folder}/symbols")

    assert to_sorted_tuples(spark.read.parquet(f"{folder}/out")) == [
        (micros(0), 5, 6, 5, 6)
    ]
    assert to_sorted_tuples(spark.read.parquet(f"{folder}/from_database")) == [
        (micros(0), 5, 6, 5, 6)
    ]
    assert to_sorted_tuples(spark.read.parquet(f"{folder}/symbols")) == [("AAAUSD", 1)]
    assert to_sorted_tuples(
        CandleDatabase(spark, url, "bars").read().select("window_end")
    ) == [(micros(5),)]


def test_jobs_read_streaming_service_output(spark, run, recorded, folder):
    for service, source, target in (
        ("ingest", "feed_frames", "trade_payloads"),
        ("store", "candle_messages", "stored_candles"),
        ("collect_metrics", "metric_scrapes", "metric_samples"),
    ):
        Path(folder, source).mkdir()
        shutil.copy(f"{recorded}/{source}.parquet", f"{folder}/{source}")
        path_args = (
            f"--source {folder}/{source} --target {folder}/live/{target}.parquet"
        )
        run(f"stream {service} {path_args} --folder {folder}/{service}")
    table = open_candle_table(spark, f"{folder}/live/stored_candles.parquet")
    # Rewriting the table leaves stale data files on disk, which jobs must not read.
    stored_count = table.upsert(table.read())

    def run_job(job_name: str):
        return catalog.JOBS[job_name](spark, f"{folder}/live")

    assert run_job("export_candle_messages").count() == stored_count
    assert (
        run_job("decode_trades").count()
        == run_duckdb_query(recorded, INGEST_FEED_SQL).num_rows
    )
    assert not run_job("health_dashboard").isEmpty()


@pytest.mark.parametrize("service", SERVICES)
def test_service_starts_before_source_has_data(run, folder, service):
    run(f"stream {service} --source {folder}/source --folder {folder}/job")
    assert list(Path(folder, "job").rglob("checkpoint"))


def test_expire_lists_removable_partition_directories(spark, run, folder, capsys):
    rows = [candle(0), candle(86_400)]
    create_candle_table(f"{folder}/table", to_dataframe(spark, CANDLE_SCHEMA, rows))
    run(f"expire --table {folder}/table --history {folder}/history --keep-days 1")

    (expired_dir,) = capsys.readouterr().out.split()
    assert expired_dir.endswith("window_date=2024-01-01") and Path(expired_dir).is_dir()
    with pytest.raises(ValueError, match="at least 1"):
        run(f"expire --table {folder}/table --history {folder}/history --keep-days 0")


def test_panel_fails_on_missing_table(run, folder):
    with pytest.raises(SystemExit, match="no candle table"):
        run(f"panel ohlc --table {folder}/typo --symbol AAAUSD")


def test_text_log_is_rejected_when_parquet_is_required(run, folder):
    with pytest.raises(ValueError, match="must come from a Parquet log"):
        run(f"stream ticker --source text:{folder} --folder {folder}/job")
