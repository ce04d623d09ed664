"""Tests for table upserts, atomic commits, retention and file cleanup."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import NAN, candle, micros, to_dataframe, trade, write_tables
from tests.compare import assert_same_rows, to_sorted_tuples
from tickloom.plans import candle_log, maintenance
from tickloom.schemas import CANDLE_SCHEMA, CANDLE_KEY, RAW_TRADES_SCHEMA
from tickloom.sources import keyed_table
from tickloom.sources.archive import ArchiveMismatchError, archive_trades
from tickloom.sources.candle_table import (
    ConstraintError,
    open_candle_table,
    create_candle_table,
    expire_candles,
    open_history_table,
    open_late_candle_table,
)
from tickloom.sources.files import Folder
from tickloom.sources.keyed_table import KeyedTable

DAY = 86_400


@pytest.fixture
def candles(spark):
    return lambda *rows: to_dataframe(spark, CANDLE_SCHEMA, rows)


def read_volumes(table: KeyedTable) -> list[float]:
    return [
        volume
        for _, volume in to_sorted_tuples(table.read().select("window_start", "volume"))
    ]


def crash(*_):
    raise OSError("made-up failure")


def test_upsert_replaces_rows_without_rewriting_other_partitions(
    spark, candles, folder
):
    table = create_candle_table(
        folder, candles(candle(0, volume=8.0), candle(10), candle(DAY))
    )
    second_day_files = table.read(first=date(2024, 1, 2)).inputFiles()
    batch_df = candles(candle(0, volume=2.0), candle(20, volume=3.0))

    assert [
        table.upsert(batch_df),
        table.upsert(batch_df),
        table.upsert(candles()),
    ] == [2, 2, 0]
    assert read_volumes(open_candle_table(spark, folder)) == [2, 1, 3, 1]
    assert table.read(first=date(2024, 1, 2)).inputFiles() == second_day_files
    assert all("/window_date=2024-01-02/" in path for path in second_day_files)


def test_upsert_rewrites_only_files_with_matching_keys(candles, folder, monkeypatch):
    monkeypatch.setattr(keyed_table, "FILE_ROWS", 2)
    table = create_candle_table(folder, candles(*(candle(10 * n) for n in range(6))))
    initial_files = set(table.read().inputFiles())

    table.upsert(candles(candle(60, volume=3.0)))
    assert len(initial_files) == 3 and initial_files < set(table.read().inputFiles())
    table.upsert(candles(candle(20, volume=2.0)))
    assert len(initial_files - set(table.read().inputFiles())) == 1
    assert read_volumes(table) == [1, 1, 2, 1, 1, 1, 3]


def test_upsert_compacts_small_files(spark, candles, folder, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_SMALL_FILES", 3)
    table = open_candle_table(spark, folder)
    for n in range(5):
        table.upsert(candles(candle(10 * n, volume=float(n))))

    assert len(table.read().inputFiles()) == 2
    assert read_volumes(table) == [0, 1, 2, 3, 4]


def test_upsert_keeps_row_with_highest_offset(spark, candles, folder):
    table = open_candle_table(spark, folder)
    for offset in (5, 4):
        batch_df = candles(
            candle(0, volume=float(offset)), candle(10 * offset, volume=float(offset))
        )
        table.upsert(batch_df.withColumn("log_offset", F.lit(offset)))

    assert read_volumes(table) == [5, 4, 5]


@pytest.mark.parametrize("hourly", [False, True])
def test_table_keeps_original_partitioning(spark, candles, folder, hourly):
    create_candle_table(folder, candles(candle(0), candle(3600)), hourly)
    table = open_candle_table(spark, folder, hourly=not hourly)
    table.upsert(candles(candle(0, volume=2.0)))

    assert read_volumes(table) == [2, 1]
    assert len(table.partitions()) == (2 if hourly else 1)


def test_crash_before_commit_leaves_table_unchanged(
    spark, candles, folder, monkeypatch
):
    table = create_candle_table(folder, candles(candle(0), candle(DAY)))
    monkeypatch.setattr(Folder, "move", crash)

    with pytest.raises(OSError):
        table.upsert(candles(candle(0, volume=5.0), candle(DAY, volume=5.0)))
    assert read_volumes(open_candle_table(spark, folder)) == [1, 1]


def test_reads_are_snapshot_isolated(candles, folder):
    table = create_candle_table(folder, candles(candle(0)))
    snapshot_df = table.read().select("volume")
    table.upsert(candles(candle(0, volume=5.0)))

    assert to_sorted_tuples(snapshot_df) == [(1,)]


def test_concurrent_write_conflict_fails_later_commit(spark, candles, folder):
    table = create_candle_table(folder, candles(candle(0)))

    def merge_with_concurrent_write(existing_df, updates_df):
        open_candle_table(spark, folder).upsert(candles(candle(10, volume=2.0)))
        return updates_df

    with pytest.raises(FileExistsError):
        table.merge(candles(candle(0, volume=5.0)), merge_with_concurrent_write)
    assert read_volumes(table) == [1, 2]


def test_writer_cleans_up_only_its_own_stale_files(spark, candles, folder):
    previous_writer, current_writer = (
        KeyedTable(spark, folder, CANDLE_SCHEMA, CANDLE_KEY, grace_s=0) for _ in "12"
    )
    previous_writer.upsert(candles(candle(0)))
    preexisting_paths = list(Path(folder, "data").iterdir())
    for volume in (2.0, 3.0, 4.0):
        current_writer.upsert(candles(candle(0, volume=volume)))

    assert [Path(path) for path in current_writer.unused_paths()] == preexisting_paths
    assert read_volumes(previous_writer) == [4]


def test_folder_discard_skips_paths_it_did_not_create(spark, tmp_path):
    (tmp_path / "precious").mkdir()
    Folder(spark, str(tmp_path)).discard("precious")

    assert (tmp_path / "precious").exists()


@pytest.mark.parametrize(
    "offender", [candle(0, 5.0), candle(10, vwap=None), candle(0, symbol=None)]
)
def test_create_rejects_nulls_and_duplicate_keys(spark, candles, folder, offender):
    with pytest.raises(ConstraintError):
        create_candle_table(folder, candles(candle(0), offender))
    assert not open_candle_table(spark, folder).exists()


def test_upsert_with_null_fails_atomically(candles, folder):
    table = create_candle_table(folder, candles(candle(0)))

    with pytest.raises(PySparkException, match="vwap must not be null"):
        table.upsert(candles(candle(0, volume=5.0), candle(DAY, vwap=None)))
    assert read_volumes(table) == [1]


def test_create_is_noop_if_table_exists(candles, folder):
    create_candle_table(folder, candles(candle(0)))
    assert read_volumes(
        create_candle_table(folder, candles(candle(0, volume=9.0)))
    ) == [1]


def test_expired_partitions_are_dropped_only_after_history_is_written(
    spark, candles, folder, monkeypatch
):
    rows = [candle(0), candle(10), candle(20, high=NAN), candle(DAY), candle(3 * DAY)]
    table = create_candle_table(f"{folder}/candles", candles(*rows))
    history = open_history_table(spark, f"{folder}/history")
    recent_files = table.read(first=date(2024, 1, 2)).inputFiles()

    for failing_table, method_name in ((history, "merge"), (table, "drop_before")):
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(failing_table, method_name, crash)
            expire_candles(table, history)
        assert table.read().count() == len(rows)
    assert expire_candles(table, history) == 0
    table.upsert(candles(candle(30, volume=99.0)))
    assert [expire_candles(table, history), expire_candles(table, history)] == [1, 0]

    hourly_df = history.read().select("window_end", "volume", "candles")
    assert to_sorted_tuples(hourly_df) == [(micros(3600), 2, 2)]
    assert read_volumes(open_late_candle_table(history)) == [99]
    assert sorted(table.read().inputFiles()) == sorted(recent_files)


def test_archive_accounts_for_every_input_row(spark, folder):
    rows = [trade(1, 0, 1.0), trade(2, DAY, 2.0, agg_trade_id=1)]
    rows += [trade(offset, DAY, 3.0, agg_trade_id=None) for offset in (3, 4)]
    rows += [trade(5, 0, NAN, symbol=None), trade(6, 0, NAN), trade(7, 0, 1.0, None)]
    rows += [trade(8, 0, 1.0, trade_time=0)]

    archive_df = archive_trades(to_dataframe(spark, RAW_TRADES_SCHEMA, rows), folder)

    assert to_sorted_tuples(archive_df.select("log_offset", "deliveries")) == [
        (1, 2),
        (3, 1),
        (4, 1),
    ]
    assert len(list(Path(folder, "archive").glob("trade_date=*"))) == 2
    reasons = to_sorted_tuples(
        spark.read.parquet(f"{folder}/quarantine").select("log_offset", "reason")
    )
    assert dict(reasons) == {
        5: "no_symbol",
        6: "bad_price",
        7: "bad_quantity",
        8: "bad_trade_time",
    }
    with pytest.raises(ArchiveMismatchError):
        archive_trades(
            to_dataframe(spark, RAW_TRADES_SCHEMA, [*rows, trade(9, 0, 1.0)]), folder
        )


def test_backfill_rejects_zero_volume_candles_and_keeps_existing_rows(spark, folder):
    trades = [trade(1, 0, 5.0, 0.0), trade(2, 10, 5.0), trade(3, 20, 5.0)]
    data_dir = write_tables(
        folder, raw_trades=trades, stored_candles=[candle(0), candle(10)]
    )
    result_df = maintenance.backfill_candles(spark, data_dir, folder)

    assert [row[-2:] for row in to_sorted_tuples(result_df)] == [
        (100, "kept"),
        (5, "replaced"),
        (5, "inserted"),
    ]
    rejected_df = spark.read.parquet(f"{folder}/rejected_candles")
    assert to_sorted_tuples(rejected_df.select(F.unix_micros("window_start"))) == [
        (micros(0),)
    ]


@pytest.mark.parametrize(
    "job",
    [
        maintenance.create_candle_table,
        maintenance.archive_trades,
        maintenance.backfill_candles,
        maintenance.expire_old_candles,
        candle_log.upsert_candle_changes,
    ],
)
def test_job_is_idempotent(spark, awkward, folder, job):
    first_run_rows = to_sorted_tuples(job(spark, awkward, folder))
    assert_same_rows(job(spark, awkward, folder), first_run_rows)
