"""Tests for the JDBC candle table, using an in-process embedded database."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tests.builders import INF, NAN, at, candle, to_dataframe
from tests.compare import assert_same_rows, to_sorted_tuples
from tickloom.schemas import CANDLE_SCHEMA
from tickloom.session import configured
from tickloom.sources.database import (
    URL_CONFIG_KEY,
    CandleDatabase,
    build_embedded_url,
    open_job_database,
)


@pytest.fixture
def database(spark, folder):
    url = build_embedded_url(spark, f"{folder}/database")
    database = CandleDatabase(spark, url, table='odd "name', batch_rows=2)
    database.create()
    return database


def test_upsert_matches_keys_exactly_and_preserves_values(spark, database):
    symbols = [
        "A",
        "a",
        "A ",
        "A  ",
        "",
        " ",
        "雾😀",
        "'; DROP TABLE x; --",
        "L" * 3000,
    ]
    rows = [
        candle(0.123, 0.1 + 0.2, symbol=symbol, trade_count=2**63 - 1)
        for symbol in symbols
    ]
    replacement = candle(0.123, 5e-324, symbol="A ", volume=1.7976931348623157e308)

    assert database.upsert(to_dataframe(spark, CANDLE_SCHEMA, rows)) == len(rows)
    database.create()
    assert (
        database.upsert(to_dataframe(spark, CANDLE_SCHEMA, [replacement, candle(7200)]))
        == 2
    )

    expected = [row for row in rows if row["symbol"] != "A "] + [
        replacement,
        candle(7200),
    ]
    assert_same_rows(
        database.read(), to_dataframe(spark, CANDLE_SCHEMA, expected), rel=0, absolute=0
    )


def test_failed_batch_leaves_table_unchanged(spark, database):
    initial_df = to_dataframe(spark, CANDLE_SCHEMA, [candle(0)])
    database.upsert(initial_df)

    with pytest.raises(Py4JJavaError):
        database.upsert(
            to_dataframe(
                spark, CANDLE_SCHEMA, [candle(0, 5.0), candle(10), candle(10, 5.0)]
            )
        )
    assert_same_rows(database.read(), initial_df)


def test_upsert_respects_batch_size_and_keeps_highest_offset(
    spark, database, monkeypatch
):
    original_commits = CandleDatabase._commits
    commit_sizes = []

    def spy_commits(*args):
        for size in original_commits(*args):
            commit_sizes.append(size)
            yield size

    monkeypatch.setattr(CandleDatabase, "_commits", spy_commits)
    for offset, count in ((2, 3), (1, 5)):
        batch_df = to_dataframe(
            spark, CANDLE_SCHEMA, [candle(10 * n, float(offset)) for n in range(count)]
        )
        database.upsert(batch_df.coalesce(1).withColumn("log_offset", F.lit(offset)))

    assert commit_sizes == [2, 1, 2, 2, 1]
    assert to_sorted_tuples(database.read().select("close")) == [
        (1,),
        (1,),
        (2,),
        (2,),
        (2,),
    ]


def test_upsert_into_new_table_avoids_full_table_scan(spark, database):
    locked_row = candle(0, symbol="Z")
    first = candle(0, symbol="A")
    second = candle(10, symbol="A")
    database.upsert(to_dataframe(spark, CANDLE_SCHEMA, [locked_row]))
    database._execute(
        "CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY('derby.locks.waitTimeout', '5')"
    )

    # A full table scan would block on this uncommitted update's lock and time out.
    with database._connection() as connection:
        connection.setAutoCommit(False)
        connection.createStatement().executeUpdate(
            """UPDATE "odd ""name" SET "close" = 0 WHERE "symbol" = 'Z'"""
        )
        try:
            assert (
                database.upsert(to_dataframe(spark, CANDLE_SCHEMA, [first, second]))
                == 2
            )
        finally:
            connection.rollback()

    assert_same_rows(
        database.read(), to_dataframe(spark, CANDLE_SCHEMA, [locked_row, first, second])
    )


def test_non_finite_values_round_trip(spark, database):
    candles_df = to_dataframe(
        spark, CANDLE_SCHEMA, [candle(0, 0.1, high=INF, low=-INF, vwap=NAN)]
    )
    database.upsert(candles_df)
    assert_same_rows(database.read(), candles_df, rel=0, absolute=0)


def test_each_run_uses_separate_table_in_configured_database(spark, database, folder):
    with configured(spark, {URL_CONFIG_KEY: database.url}):
        open_job_database(spark, f"{folder}/first").upsert(
            to_dataframe(spark, CANDLE_SCHEMA, [candle(0)])
        )
        tables = [
            open_job_database(spark, f"{folder}/{run_name}")
            for run_name in ("first", "second")
        ]
    assert [table.read().count() for table in tables] == [1, 0]


def test_unsupported_jdbc_dialect_is_rejected(spark):
    with pytest.raises(ValueError, match="no support for abacus"):
        CandleDatabase(spark, "jdbc:abacus:beads")
