"""Test that sketches stay within error bounds and models beat their baselines on held-out data."""

import math
from itertools import pairwise
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F

from tests import brute_force as brute
from tests.builders import NAN, at, candle, micros, sample, to_dataframe, write_tables
from tests.compare import records, to_sorted_tuples
from tickloom.functions import health
from tickloom.models import next_candle, regimes
from tickloom.plans import delivery, fitted, trades
from tickloom.schemas import CANDLE_SCHEMA
from tickloom.sources.logs import Journal
from tickloom.sources.recorded import read_table

GRAINS = {"hour": 3600 * 10**6, "day": 86_400 * 10**6}


def group_by_period(
    rows: list[dict], time_col: str
) -> dict[tuple[str, int], list[dict]]:
    periods = {}
    for row in rows:
        for grain, period_us in GRAINS.items():
            periods.setdefault(
                (grain, row[time_col] // period_us * period_us), []
            ).append(row)
    return periods


def test_trade_value_quantiles_are_within_rank_error(spark, data_dir):
    trades_by_symbol = brute.group_by_symbol(brute.read_positive_trades(data_dir))
    result = records(trades.approx_trade_value_quantiles(spark, data_dir))

    assert {r["symbol"]: r["trades"] for r in result} == {
        s: len(t) for s, t in trades_by_symbol.items()
    }
    for row in result:
        values = sorted(
            trade["price"] * trade["quantity"]
            for trade in trades_by_symbol[row["symbol"]]
        )
        for name, q in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            min_rank = max(math.floor((q - 0.001) * len(values)), 1)
            max_rank = math.ceil((q + 0.001) * len(values))
            assert values[min_rank - 1] <= row[name] <= values[max_rank - 1]


def test_distinct_trade_counts_are_within_five_percent(spark, data_dir):
    raw_trades = brute.table(data_dir, "raw_trades")
    keyed_trades = [
        t
        for t in raw_trades
        if t["symbol"] is not None and t["agg_trade_id"] is not None
    ]
    periods = group_by_period(keyed_trades, "appended_at")
    periods["all", min(start for grain, start in periods if grain == "hour")] = (
        keyed_trades
    )
    result = to_sorted_tuples(delivery.approx_distinct_trades(spark, data_dir))

    assert [row[:3] for row in result] == sorted(
        (*key, len(v)) for key, v in periods.items()
    )
    for grain, start, _, estimate in result:
        exact_count = len(
            {(t["symbol"], t["agg_trade_id"]) for t in periods[grain, start]}
        )
        assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_flush_quantiles_are_within_one_percent(spark, data_dir):
    batches = {
        row["batch_id"]: row for row in brute.table(data_dir, "flush_log")
    }.values()
    valid_flushes = [
        row for row in batches if row["ok"] and 0 < (row["duration_s"] or 0) < math.inf
    ]
    periods = group_by_period(valid_flushes, "ts")
    result = to_sorted_tuples(delivery.approx_flush_quantiles(spark, data_dir))

    assert [row[:3] for row in result] == sorted(
        (*key, len(v)) for key, v in periods.items()
    )
    for grain, start, count, *estimates in result:
        durations = sorted(row["duration_s"] for row in periods[grain, start])
        exact_quantiles = [
            durations[(percentile * count + 99) // 100 - 1]
            for percentile in (50, 95, 99)
        ]
        assert estimates == pytest.approx(exact_quantiles, rel=0.01)


def split_train_test(candles: list[dict]) -> tuple[list[dict], list[tuple[dict, dict]]]:
    """Split by time into training candles and a (previous, current) pair per held-out candle."""
    starts = sorted({row["window_start"] for row in candles})
    cutoff = starts[(4 * len(starts) + 4) // 5 - 1]
    pairs = [
        p
        for history in brute.group_by_symbol(candles, "window_start").values()
        for p in pairwise(history)
    ]
    train_rows = [row for row in candles if row["window_start"] <= cutoff]
    return train_rows, [
        (prev, row) for prev, row in pairs if row["window_start"] > cutoff
    ]


def test_trade_count_forecast_beats_naive_baseline(spark, data_dir, folder):
    _, held_out = split_train_test(
        [c for c in brute.read_finite_candles(data_dir) if c["trade_count"] > 0]
    )
    result = to_sorted_tuples(fitted.forecast_trade_count(spark, data_dir, folder))

    assert [row[:4] for row in result] == sorted(
        (row["symbol"], row["window_start"], row["trade_count"], prev["trade_count"])
        for prev, row in held_out
    )
    actual, naive, predicted = np.log1p([row[2:] for row in result]).T
    errors = {"model_error": predicted - actual, "naive_error": naive - actual}
    errors = {name: np.mean(residuals**2) for name, residuals in errors.items()}
    assert predicted.min() >= 0 and errors["model_error"] <= 0.9 * errors["naive_error"]
    assert Journal(spark, folder).entry("scores") == pytest.approx(errors)
    assert LinearRegressionModel.load(f"{folder}/model").coefficients.size > 0


def compute_direction_losses(spark, data_dir: str, folder: str) -> dict[str, float]:
    valid_candles = [
        c for c in brute.read_finite_candles(data_dir) if min(c["open"], c["close"]) > 0
    ]
    train_rows, held_out = split_train_test(valid_candles)
    result = to_sorted_tuples(fitted.predict_candle_direction(spark, data_dir, folder))

    assert [row[:3] for row in result] == sorted(
        (row["symbol"], row["window_start"], row["close"] >= row["open"])
        for _, row in held_out
    )
    is_up, base_rate, p_up = np.array([row[2:] for row in result]).T
    assert base_rate == pytest.approx(
        fmean(row["close"] >= row["open"] for row in train_rows)
    )
    assert 0 < p_up.min() and p_up.max() < 1
    return {
        name: -np.mean(np.log(np.where(is_up, p, 1 - p)))
        for name, p in {"model_loss": p_up, "base_rate_loss": base_rate}.items()
    }


def test_direction_model_beats_base_rate(spark, recorded, folder):
    losses = compute_direction_losses(spark, recorded, folder)
    assert losses["model_loss"] < losses["base_rate_loss"]


def test_direction_model_reports_losses(spark, awkward, folder):
    losses = compute_direction_losses(spark, awkward, folder)
    assert Journal(spark, folder).entry("scores") == pytest.approx(losses)


@pytest.mark.parametrize(
    "fit", [next_candle.forecast_trade_count, next_candle.predict_direction]
)
def test_forecasts_have_no_target_leakage_or_partition_dependence(spark, awkward, fit):
    stored_df = read_table(spark, awkward, "stored_candles")
    is_last = (F.col("window_start") >= at(6 * 86_400 + 590)) & (
        F.col("trade_count") > 0
    )
    perturbed_df = stored_df.repartition(3).withColumns(
        {
            c: F.when(is_last, F.col(c) * 9).otherwise(F.col(c))
            for c in ("trade_count", "close")
        }
    )

    original_rows, perturbed_rows = (
        to_sorted_tuples(fit(df).predictions) for df in (stored_df, perturbed_df)
    )
    assert original_rows != perturbed_rows
    assert [row[-1] for row in original_rows] == [row[-1] for row in perturbed_rows]


def test_forecasts_fall_back_on_constant_history(spark):
    constant_df = to_dataframe(
        spark, CANDLE_SCHEMA, [candle(10 * step, trade_count=3) for step in range(10)]
    )

    assert [
        row[-1]
        for row in to_sorted_tuples(
            next_candle.forecast_trade_count(constant_df).predictions
        )
    ] == [3, 3]
    directions = to_sorted_tuples(
        next_candle.predict_direction(constant_df).predictions
    )
    assert [0.99 < row[-1] < 1 for row in directions] == [True, True]


def test_volatility_model_minimises_loss_over_parameter_grid(spark, data_dir):
    histories = brute.group_by_symbol(
        brute.read_positive_close_candles(data_dir), "window_start"
    )
    returns = {
        symbol: [
            10_000 * math.log(row["close"] / prev["close"])
            for prev, row in pairwise(history)
            if row["window_start"] - prev["window_start"] == 10**7
        ]
        for symbol, history in histories.items()
    }
    grid = [(a / 20, b / 20) for a in range(20) for b in range(20 - a)]
    result = to_sorted_tuples(fitted.fit_volatility_model(spark, data_dir))

    assert [row[0] for row in result] == sorted(
        s for s, r in returns.items() if r[29:] and any(r)
    )
    for symbol, count, mean_square, alpha, beta, loss, next_variance in result:
        symbol_returns = returns[symbol]
        assert (count, mean_square) == pytest.approx(
            (len(symbol_returns), fmean(r * r for r in symbol_returns))
        )
        assert (loss, next_variance) == pytest.approx(
            brute.garch(symbol_returns, alpha, beta), rel=1e-9
        )
        assert (
            loss
            <= min(brute.garch(symbol_returns, *params)[0] for params in grid) + 1e-9
        )


def kmeans_cost(points: np.ndarray, centroids: np.ndarray) -> float:
    for _ in range(50):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        labels = distances.argmin(axis=1)
        centroids = np.array(
            [points[labels == k].mean(axis=0) for k in np.unique(labels)]
        )
    return distances.min(axis=1).sum()


def test_regimes_are_compact_clusters_ordered_by_activity(spark, data_dir, folder):
    valid_candles = [
        row
        for row in brute.read_finite_candles(data_dir)
        if row["trade_count"] > 0 and 0 < row["low"] <= row["high"]
    ]
    minute_groups = brute.group_rows(
        valid_candles, lambda c: (c["symbol"], c["window_start"] // 6e7 * 6e7)
    )
    result = to_sorted_tuples(fitted.cluster_market_regimes(spark, data_dir, folder))

    assert [row[:2] for row in result] == sorted(minute_groups)
    for symbol, start, activity, spread, _ in result:
        group = minute_groups[symbol, start]
        high_low_ratio = max(row["high"] for row in group) / min(
            row["low"] for row in group
        )
        assert math.isclose(
            activity, math.log(sum(row["trade_count"] for row in group))
        )
        assert math.isclose(spread, math.log(1 + 10_000 * math.log(high_low_ratio)))

    features = np.array([row[2:4] for row in result])
    labels = np.array([row[4] for row in result])
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array([points[labels == regime].mean(axis=0) for regime in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    rng = np.random.default_rng(1)
    best_cost = min(kmeans_cost(points, rng.choice(points, 4)) for _ in range(20))
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.99
    assert ((points - centroids[labels]) ** 2).sum() <= 1.02 * best_cost
    assert Journal(spark, folder).entry("model")["centres"] == pytest.approx(
        centroids, abs=1e-6
    )


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ([5, 5, 5], [0, 0, 0]),
        ([9, 1, 9, 3], [2, 0, 2, 1]),
        ([10**6, 10**6 + 1, 10**6 + 2, 1], [1, 2, 3, 0]),
    ],
)
def test_regime_count_is_limited_by_distinct_points(spark, counts, expected):
    rows = [
        candle(60 * minute, trade_count=count) for minute, count in enumerate(counts)
    ]
    result = regimes.cluster_regimes(to_dataframe(spark, CANDLE_SCHEMA, rows))
    assert [row[-1] for row in to_sorted_tuples(result.minutes)] == expected


def test_detects_injected_health_anomalies_without_false_positives(spark, folder):
    # One hour of synthetic consumer metrics: a stall, slow writes, errors, a memory spike, a restart.
    totals, rows = {}, []
    for seconds in range(0, 3600, 5):
        minute = seconds // 60
        jitter = 1 + 0.03 * math.sin(seconds)
        increments = {
            health.CONSUMED: 0 if minute == 10 else 500 * jitter,
            health.FLUSH_COUNT: 5,
            health.FLUSH_SUM: (2 if minute == 20 else 0.05) * jitter,
            health.FLUSH_ERRORS: 3 if minute == 30 else 0,
        }
        prev_totals = {} if seconds == 3000 else totals
        totals = {
            metric: prev_totals.get(metric, 0.0) + delta
            for metric, delta in increments.items()
        }
        memory = {health.CONSUMER_MEMORY: (2e8 if minute == 40 else 5e7) * jitter}
        rows += [
            sample(seconds, value, metric)
            for metric, value in (totals | memory).items()
        ]
    dirty_rows = [
        sample(71, NAN, health.CONSUMED),
        sample(72, None, health.CONSUMED),
        rows[90],
    ]
    data_dir = write_tables(folder, metric_samples=rows + dirty_rows)

    scored_df = fitted.detect_health_anomalies(spark, data_dir)

    assert scored_df.count() == 60 * 4
    assert to_sorted_tuples(
        scored_df.where("is_anomaly").select("minute_start", "signal")
    ) == [
        (micros(600), "throughput"),
        (micros(1200), "write_latency"),
        (micros(1800), "errors"),
        (micros(2400), "memory"),
    ]


def test_anomaly_rate_is_low_on_recorded_data(spark, recorded):
    scored_rows = records(fitted.detect_health_anomalies(spark, recorded))

    assert all(math.isfinite(row["score"]) for row in scored_rows)
    assert 0 < fmean(row["is_anomaly"] for row in scored_rows) < 0.1
