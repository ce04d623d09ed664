"""Command-line interface to run jobs and streaming services, and to query and expire candles."""

import argparse
import json
import signal
import sys
import threading
from collections.abc import Sequence
from dataclasses import fields
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame

from tickloom import catalog
from tickloom.operators import panels
from tickloom.session import build_session
from tickloom.sources.candle_table import (
    RECENT_DAYS,
    open_candle_table,
    expire_candles,
    open_history_table,
    open_late_candle_table,
)
from tickloom.sources.database import CandleDatabase
from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.sample_table import open_sample_table
from tickloom.streaming.runtime import drain, serve
from tickloom.streaming.services import SERVICES, Settings
from tickloom.streaming.stack import read_stage_metrics

PANELS = {
    "ohlc": panels.ohlc_series,
    "close": panels.close_series,
    "vwap": panels.vwap_series,
    "volume": panels.volume_series,
    "trade_count": panels.trade_count_series,
    "latest_close": panels.latest_close,
}
OVERVIEWS = {"symbols": panels.symbol_list, "newest": panels.latest_candles}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _cmd_list(_: argparse.Namespace) -> None:
    print("Jobs, for 'run':")
    for name in catalog.JOBS:
        print(f"  {name:30}{catalog.get_job_description(name)}")
    print("Services, for 'stream':")
    for name, service in SERVICES.items():
        print(f"  {name:30}{service.__doc__}")


def _cmd_run(arguments: argparse.Namespace) -> None:
    job = catalog.JOBS[arguments.job]
    output_kwargs = (
        {"output": arguments.output} if catalog.writes_output(arguments.job) else {}
    )
    _save_or_show(
        job(build_session(arguments.job), arguments.data, **output_kwargs), arguments
    )


def _stream(arguments: argparse.Namespace) -> None:
    setting_names = {setting.name for setting in fields(Settings)}
    settings_kwargs = {
        name: value for name, value in vars(arguments).items() if name in setting_names
    }
    jobs = SERVICES[arguments.service](
        Settings(build_session(arguments.service), **settings_kwargs)
    )
    if "interval" not in arguments:
        drain(*jobs)
        return
    stop_event = threading.Event()
    for stop_signal in (signal.SIGINT, signal.SIGTERM):
        signal.signal(stop_signal, lambda *_: stop_event.set())
    serve(*jobs, stop=stop_event, interval_s=arguments.interval)


def _cmd_panel(arguments: argparse.Namespace) -> None:
    if arguments.panel in OVERVIEWS:
        _save_or_show(
            OVERVIEWS[arguments.panel](_load_candles(arguments)).orderBy("list_no"),
            arguments,
        )
        return
    if arguments.symbol is None:
        raise SystemExit(f"tickloom: the panel {arguments.panel} needs --symbol")
    end = arguments.end or datetime.now(UTC)
    start = arguments.start or end - timedelta(seconds=panels.DEFAULT_RANGE_SECONDS)
    candles_df = _load_candles(arguments, start.date(), end.date())
    _save_or_show(
        PANELS[arguments.panel](candles_df, arguments.symbol, start, end), arguments
    )


def _load_candles(arguments: argparse.Namespace, *date_range: date) -> DataFrame:
    if not arguments.table.startswith("jdbc:"):
        return _open_existing_table(arguments.table).read(*date_range)
    database = CandleDatabase(
        build_session(),
        arguments.table,
        arguments.database_table,
        arguments.database_properties,
    )
    return database.read(arguments.symbol)


def _cmd_expire(arguments: argparse.Namespace) -> None:
    table = _open_existing_table(arguments.table)
    history = open_history_table(table.spark, arguments.history)
    if late_count := expire_candles(table, history, arguments.keep_days):
        print(
            f"{late_count} late candles were moved to {open_late_candle_table(history).path}",
            file=sys.stderr,
        )
    for path in table.unused_paths():
        print(path)


def _cmd_publish_metrics(arguments: argparse.Namespace) -> None:
    spark = build_session()
    samples_df = read_stage_metrics(
        spark, arguments.ingest, arguments.store, arguments.connections
    )
    open_sample_table(spark, arguments.target).overwrite(samples_df)


def _open_existing_table(path: str) -> KeyedTable:
    table = open_candle_table(build_session(), path)
    if not table.exists():
        raise SystemExit(f"tickloom: there is no candle table at {path}")
    return table


def _save_or_show(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save:
        df.write.parquet(arguments.save)
    else:
        df.show(arguments.rows, truncate=False)


def _parse_utc_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def _read_json_file(path: str) -> dict[str, str]:
    return json.loads(Path(path).read_text())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--save", help="write the whole result to this new Parquet folder"
    )
    output_parser.add_argument(
        "--rows", type=int, default=20, help="rows to print otherwise"
    )

    subparsers.add_parser("list", help="name all jobs and services").set_defaults(
        command=_cmd_list
    )

    run_parser = subparsers.add_parser(
        "run", parents=[output_parser], help="run a job over recorded tables"
    )
    run_parser.set_defaults(command=_cmd_run)
    run_parser.add_argument("job", choices=catalog.JOBS, metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="the folder of <table>.parquet"
    )
    run_parser.add_argument(
        "--output", help="the folder for the tables and logs that the job writes"
    )

    stream_parser = subparsers.add_parser(
        "stream", argument_default=argparse.SUPPRESS, help="run a streaming service"
    )
    stream_parser.set_defaults(command=_stream)
    add_option = stream_parser.add_argument
    add_option("service", choices=SERVICES, metavar="SERVICE")
    add_option(
        "--source",
        required=True,
        help="a Parquet folder, text:FOLDER or kafka://HOSTS/TOPIC",
    )
    add_option(
        "--folder", required=True, help="the service's checkpoint, state and rejects"
    )
    add_option(
        "--target", help="a log like the source, or a table's folder or JDBC URL"
    )
    add_option(
        "--interval",
        type=float,
        help="seconds between batches; without it, drain and stop",
    )
    add_option(
        "--batch-size", type=int, help="the most rows per batch, taken in log order"
    )
    add_option(
        "--only-new",
        action="store_true",
        help="skip what was logged before the first start",
    )
    add_option("--width", dest="width_s", type=int, help="seconds per candle")
    add_option(
        "--delay",
        dest="delay_s",
        type=int,
        help="seconds by which the watermark trails",
    )
    add_option(
        "--ledger-batch-rows", type=int, help="valid messages per batch of catch_up"
    )
    add_option(
        "--batches-per-commit", type=int, help="batches that catch_up commits together"
    )
    add_option("--database-table", help="the name of the table behind a JDBC URL")
    add_option("--database-batch-rows", type=int, help="the most rows per transaction")
    add_option(
        "--database-properties",
        type=_read_json_file,
        help="a JSON file of JDBC properties",
    )

    panel_parser = subparsers.add_parser(
        "panel", parents=[output_parser], help="read one chart from a table"
    )
    panel_parser.set_defaults(command=_cmd_panel)
    panel_parser.add_argument("panel", choices=PANELS | OVERVIEWS)
    panel_parser.add_argument(
        "--table", required=True, help="the candle table's folder or JDBC URL"
    )
    panel_parser.add_argument("--database-table", default=Settings.database_table)
    panel_parser.add_argument("--database-properties", type=_read_json_file)
    panel_parser.add_argument(
        "--symbol", help="needed by all panels but symbols and newest"
    )
    panel_parser.add_argument(
        "--start", type=_parse_utc_timestamp, help="by default an hour before the end"
    )
    panel_parser.add_argument(
        "--end",
        type=_parse_utc_timestamp,
        help="by default now; UTC unless a zone is given",
    )

    expire_parser = subparsers.add_parser(
        "expire",
        help="move old candles to hourly history, and print the paths no longer used",
    )
    expire_parser.set_defaults(command=_cmd_expire)
    expire_parser.add_argument(
        "--table", required=True, help="the candle table's folder"
    )
    expire_parser.add_argument(
        "--history", required=True, help="the history table's folder"
    )
    expire_parser.add_argument("--keep-days", type=int, default=RECENT_DAYS)

    publish_parser = subparsers.add_parser(
        "publish-metrics", help="turn the services' counts into samples"
    )
    publish_parser.set_defaults(command=_cmd_publish_metrics)
    publish_parser.add_argument(
        "--ingest", required=True, help="the folder of the ingest stage"
    )
    publish_parser.add_argument(
        "--store", required=True, help="the folder of the store stage"
    )
    publish_parser.add_argument(
        "--connections", help="a Parquet folder of connection events"
    )
    publish_parser.add_argument(
        "--target", required=True, help="the sample table's folder"
    )
    return parser
