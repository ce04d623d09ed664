"""Tests that block-partitioned operators match their single-task equivalents."""

import math
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import candle, to_dataframe, write_tables
from tests.compare import assert_same_rows, run_duckdb_query, to_sorted_tuples
from tickloom.operators import blocks, correlation, scans
from tickloom.operators.blocks import BLOCK
from tickloom.operators.components import connected_components
from tickloom.plans import prices
from tickloom.schemas import LONG, build_schema
from tickloom.sources.recorded import read_table


@pytest.fixture(scope="module")
def numbers(spark):
    id_hash = F.hash("id")
    return spark.range(-150, 150).select(
        "id",
        F.pmod(id_hash, F.lit(3)).alias("key"),
        F.when(id_hash % 5 < 1, id_hash % 100).alias("value"),
    )


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_scans_match_native_window_functions(numbers, block_size):
    running_window = Window.partitionBy("key").orderBy("id")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    pairs = {
        "total": (
            scans.running_sum("value"),
            F.zeroifnull(F.sum("value").over(running_window)),
        ),
        "number": (scans.running_count(), F.row_number().over(running_window)),
        "highest": (scans.running_max("value"), F.max("value").over(running_window)),
        "lowest": (scans.running_min("value"), F.min("value").over(running_window)),
        "known": (
            scans.last_non_null("value"),
            F.last("value", True).over(running_window),
        ),
        "earlier": (
            scans.previous_non_null("value"),
            F.last("value", True).over(preceding_window),
        ),
        "next_id": (scans.next_value("id"), F.lead("id").over(running_window)),
        "overall": (
            scans.overall_sum("value"),
            F.sum("value").over(Window.partitionBy("key")),
        ),
    }
    blocked_df = numbers.withColumn(BLOCK, F.floor(F.col("id") / block_size))

    assert_same_rows(
        scans.scan(
            blocked_df,
            ["key"],
            ["id"],
            **{name: pair[0] for name, pair in pairs.items()},
        ).select("id", *pairs),
        numbers.select("id", *(pair[1].alias(name) for name, pair in pairs.items())),
    )


@pytest.mark.parametrize("block_rows", [3, 16])
def test_trailing_windows_span_block_boundaries(numbers, block_rows):
    def build_rolling_sum(window):
        return {"recent": F.sum("value").over(window.rowsBetween(-5, 0))}

    blocked_df = numbers.withColumn(BLOCK, F.floor(F.col("id") / 10))
    assert_same_rows(
        scans.with_trailing_windows(
            blocked_df, ["key"], ["id"], 5, build_rolling_sum, block_rows
        ).select("id", "recent"),
        numbers.withColumns(
            build_rolling_sum(Window.partitionBy("key").orderBy("id"))
        ).select("id", "recent"),
    )


@pytest.mark.parametrize("max_quantiles", [1024, 8])
def test_balanced_blocks_preserve_order_and_split_skewed_value(
    spark, monkeypatch, max_quantiles
):
    monkeypatch.setattr(blocks, "MAX_QUANTILES", max_quantiles)
    skewed_time = (
        F.when(F.col("id") % 3 == 0, 10**9).otherwise(F.col("id") ** 3).cast("long")
    )
    df = spark.range(6000).select(skewed_time.alias("time"), "id")

    block_ids = [
        block
        for _, _, block in to_sorted_tuples(
            blocks.balanced_blocks(df, "time", ties="id")
        )
    ]
    assert block_ids == sorted(block_ids)
    assert max(map(block_ids.count, set(block_ids))) < len(block_ids) / 8


def test_connected_components_on_long_chain_and_star_graphs(spark):
    chain = Random(3).sample(range(10, 210), 200)
    pairs = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(450, 550)),
        (7, 7),
        (2, 1),
    ]
    edges_df = to_dataframe(
        spark, build_schema(a=LONG, b=LONG), [{"a": a, "b": b} for a, b in pairs * 2]
    )

    assert dict(to_sorted_tuples(connected_components(edges_df))) == (
        {2: 1} | dict.fromkeys(range(11, 210), 10) | dict.fromkeys(range(451, 550), 450)
    )


@pytest.fixture(scope="module")
def chained_symbols(tmp_path_factory):
    """Write synthetic candles where adjacent symbols correlate and duplicated series tie exactly."""
    rng, num_symbols = Random(5), 14
    symbols = rng.sample([f"S{i:02}" for i in range(num_symbols)], num_symbols)
    closes, rows = [100.0] * num_symbols, []
    for minute in [*range(150), *range(9000, 9150)]:
        shocks = [rng.gauss(0, 0.01) for _ in range(num_symbols + 3)]
        for i, symbol in enumerate(symbols):
            closes[i] *= math.exp(sum(shocks[i : i + 4]))
            aliases = [symbol] if i else [symbol, "A", "Z", "é"]
            if i != 9 and rng.random() < 0.9:
                rows += [
                    candle(60 * minute, closes[i], symbol=alias) for alias in aliases
                ]
    return write_tables(tmp_path_factory.mktemp("chained"), stored_candles=rows)


@pytest.mark.parametrize(
    ("operator", "sql"),
    [
        (correlation.correlated_peers, prices.CORRELATED_PEERS_SQL),
        (correlation.comovement_groups, prices.COMOVEMENT_GROUPS_SQL),
    ],
    ids=["peers", "groups"],
)
def test_correlation_includes_cross_tile_pairs(spark, chained_symbols, operator, sql):
    candles_df = read_table(spark, chained_symbols, "stored_candles")
    assert_same_rows(
        operator(candles_df, tile_symbols=5), run_duckdb_query(chained_symbols, sql)
    )
