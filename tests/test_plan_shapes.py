"""Tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest

from tests.builders import at
from tickloom import catalog
from tickloom.models.trend_rules import backtest_daily_returns
from tickloom.operators.frames import accepted_trades, classify_frames
from tickloom.session import configured
from tickloom.sources.candle_table import create_candle_table
from tickloom.sources.recorded import read_table

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "999",
}


@pytest.fixture
def explain(spark, capsys):
    def get_physical_plan(build_df) -> str:
        with configured(spark, NO_BROADCAST_CONF):
            build_df().explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def plan_of(spark, awkward, explain):
    return lambda name: explain(lambda: catalog.JOBS[name](spark, awkward))


def test_candles_use_hash_aggregation_with_one_shuffle_and_read_five_columns(plan_of):
    plan = plan_of("candles_10s")

    assert plan.count("Exchange") == 1 and plan.count("HashAggregate") == 2
    assert "GreaterThanOrEqual(trade_time,1000000000000)" in plan
    assert len(re.search(r"ReadSchema: struct<(.*)>", plan)[1].split(",")) == 5


def test_health_dashboard_pushes_down_time_range_filter(plan_of):
    pushed_filters = re.findall(r"PushedFilters: .*", plan_of("health_dashboard"))
    assert pushed_filters and all(
        "GreaterThanOrEqual(ts," in filters for filters in pushed_filters
    )


def test_trend_rules_share_one_short_sliding_window_frame(spark, awkward, explain):
    plan = explain(
        lambda: backtest_daily_returns(read_table(spark, awkward, "stored_candles"))
    )

    assert re.findall(r"(?:avg|sum)\(close#\d+\) window.*?RowFrame, (-\d+)", plan) == [
        "-4"
    ]
    assert len(re.findall(r"Sort \[.*position#", plan)) == 1
    assert plan.index("Generate inline") < plan.index("HashAggregate")


def test_filters_do_not_duplicate_jvm_json_parsing(spark, awkward, explain, plan_of):
    frames_df = read_table(spark, awkward, "feed_frames")
    plans = explain(lambda: accepted_trades(classify_frames(frames_df))), plan_of(
        "candle_freshness"
    )

    for plan in plans:
        assert plan.count("parseJson") == plan.count("from_json") == 1
        (python_node,) = re.findall(r"\w*(?:Python|Arrow).*", plan)
        assert python_node.startswith(
            "ArrowEvalPython [condense(CASE WHEN ((octet_length("
        )


@pytest.mark.parametrize(
    "name",
    [
        "connection_outages",
        "counter_rates",
        "delivery_counts",
        "direction_streaks",
        "feed_latency",
        "late_trades",
        "max_drawdown",
        "moving_price_bands",
        "rsi_and_true_range",
        "scrape_gaps",
        "tick_bars",
        "trade_id_gaps",
        "trade_markouts",
    ],
)
def test_windows_are_partitioned_by_block(plan_of, name):
    plan = plan_of(name)
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)

    assert windows and all(
        re.search(r"\b(block|stretch\w*)#", window) for window in windows
    )
    assert not re.search("Broadcast|Cartesian", plan)
