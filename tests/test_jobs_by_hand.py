"""Job tests with small input tables and hand-computed expected results, covering boundary values."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from math import exp, hypot, log

import pytest

from tests.builders import (
    INF,
    NAN,
    candle,
    make_frame_json,
    make_log_rows,
    make_message_json,
    micros,
    millis,
    sample,
    trade,
    write_tables,
)
from tests.compare import assert_same_rows, to_sorted_tuples
from tickloom import catalog
from tickloom.functions.health import CONNECTED, PRODUCER_MEMORY, PUBLISHED, RECONNECTS

DAY = 86_400
T = micros

# Maps each job name to a function returning (input tables, columns to compare, expected rows).
CASES: dict[str, Callable[[], tuple[dict, str, list[tuple]]]] = {}


def case(function: Callable) -> None:
    CASES[function.__name__] = function


def make_request(
    request_id: int, start: float | None, end: float | None, **overrides
) -> dict:
    bounds = {"range_from": start, "range_to": end}
    defaults = {"request_id": request_id, "requested_at": T(3610), "symbol": "AAAUSD"}
    return (
        defaults
        | {name: T(s) for name, s in bounds.items() if s is not None}
        | overrides
    )


def make_event(event_id: int, seconds: float, kind: str | None, run: int = 1) -> dict:
    return {
        "event_id": event_id,
        "instance": "one",
        "run_id": run,
        "ts": T(seconds),
        "kind": kind,
    }


def make_received_frames(*arrivals: tuple[float, str | None]) -> list[dict]:
    return [
        {
            "frame_id": frame_id,
            "instance": "one",
            "received_at": T(seconds),
            "frame": text,
        }
        for frame_id, (seconds, text) in enumerate(arrivals)
    ]


def series(metric: str, values: dict) -> list[dict]:
    return [sample(seconds, value, metric) for seconds, value in values.items()]


def make_candles_from_closes(*prices: float, symbol: str = "AAAUSD") -> list[dict]:
    return [
        candle(10 * n, float(price), symbol=symbol) for n, price in enumerate(prices)
    ]


DASHBOARD_TABLES = {
    "stored_candles": [
        candle(0, 1.0),
        candle(10, 2.0, open=3.0),
        candle(20, 4.0, open=NAN),
    ],
    "panel_requests": [
        make_request(1, 0, 10),
        make_request(2, None, None),
        make_request(3, 10, 0),
        make_request(4, 0, 20, symbol="aaausd"),
        make_request(5, 20.000001, 99),
    ],
}


@case
def market_dashboard():
    expected = [
        (1, T(0), 1, "up"),
        (1, T(10), 2, "down"),
        (2, T(10), 1, "down"),
        (2, T(20), 2, None),
    ]
    return DASHBOARD_TABLES, "request_id window_start point_no direction", expected


@case
def latest_close():
    expected = [
        (1, T(10), 2.0),
        (2, T(20), 4.0),
        (3, None, None),
        (4, None, None),
        (5, None, None),
    ]
    return DASHBOARD_TABLES, "request_id window_start close", expected


@case
def serve_dashboard_from_database():
    messages = make_log_rows(
        "message", make_message_json(10, 7.0), make_message_json(10, 8.0), "{"
    )
    expected = [(1, 1.0, 8.0), (1, 8.0, 8.0), (2, 4.0, 4.0), (2, 8.0, 4.0)]
    return (
        DASHBOARD_TABLES | {"candle_messages": messages},
        "request_id close latest_close",
        expected,
    )


@case
def chart_downsample():
    requests = [
        make_request(1, 0, 40, max_points=2),
        make_request(2, 0, 40.001, max_points=2),
    ]
    candles = [
        candle(0, 1.0),
        candle(10, 5.0, volume=3.0),
        candle(20, 9.0),
        candle(30, high=INF),
    ]
    expected = [
        (1, T(0), 20, 4.0, 5.0, 2),
        (1, T(20), 20, 9.0, 9.0, 1),
        (2, T(0), 30, 5.0, 9.0, 3),
    ]
    tables = {"panel_requests": requests, "stored_candles": candles}
    return tables, "request_id period_start width_s vwap close candles", expected


@case
def health_dashboard():
    samples = series(RECONNECTS, {0: 0, 5: 1, 10: 10}) + series(
        CONNECTED, {5: 1, 10: 0}
    )
    samples += series(PUBLISHED, {0: 0, 5: 30, 10: 60})
    expected = [
        (RECONNECTS, T(0), 0.0, False, "green"),
        (RECONNECTS, T(5), 1.0, False, "yellow"),
    ]
    expected += [(RECONNECTS, T(10), 10.0, True, "red")]
    expected += [
        (CONNECTED, T(5), 1.0, False, "UP"),
        (CONNECTED, T(10), 0.0, True, "DOWN"),
    ]
    expected += [
        ("produced", T(5), 0.5, False, None),
        ("produced", T(10), 1.0, True, None),
    ]
    return {"metric_samples": samples}, "series ts value is_latest status", expected


@case
def latest_health_status():
    samples = [sample(0, n, RECONNECTS, instance=str(n)) for n in (0.5, 1, 9, 10)]
    samples += series(CONNECTED, {0: 1, 5: 0, 9: NAN}) + [
        sample(0, 2, CONNECTED, instance="two")
    ]
    expected = [
        ("0.5", 9.0, "green"),
        ("1", 9.0, "yellow"),
        ("9", 9.0, "yellow"),
        ("10", 9.0, "red"),
    ]
    expected += [("one", 4.0, "DOWN"), ("two", 9.0, None)]
    return {"metric_samples": samples}, "instance age_s status", expected


def make_flush_attempts(*outcomes: tuple[bool, float]) -> list[dict]:
    defaults = {"instance": "one", "run_id": 1, "consumed": 3, "rows_committed": 2}
    return [
        defaults
        | {"batch_id": batch_id, "ts": T(batch_id), "ok": ok, "duration_s": duration_s}
        for batch_id, (ok, duration_s) in enumerate(outcomes)
    ]


@case
def flush_histogram():
    log_rows = make_flush_attempts(
        (True, 0.005), (True, 2.5), (True, 3.0), (False, 0.001), (True, NAN)
    )
    counts = {
        0.001: 0,
        0.005: 1,
        0.01: 1,
        0.025: 1,
        0.05: 1,
        0.1: 1,
        0.25: 1,
        0.5: 1,
        1.0: 1,
    }
    expected = [
        (le, count, 3, 5.505) for le, count in (counts | {2.5: 2, INF: 3}).items()
    ]
    return (
        {"flush_log": log_rows * 2},
        "le bucket_count duration_count duration_sum",
        expected,
    )


@case
def ingest_counts():
    frames = make_received_frames(
        (0, make_frame_json()), (1, "[]"), (59.999999, None), (60, make_frame_json())
    )
    columns = (
        "minute_start published ignored parse_errors published_total parse_errors_total"
    )
    return (
        {"feed_frames": frames},
        columns,
        [(T(0), 1, 1, 1, 1, 1), (T(60), 1, 0, 0, 2, 1)],
    )


@case
def subscribed_trades():
    symbols = ["ÄUSD", "äusd", " ÄUSD", "BUSD", "CUSD", None]
    streams = ["äusd@aggTrade", "äusd@aggTrade", "BUSD@aggTrade", "cusd@trade", None]
    tables = {
        "raw_trades": [
            trade(n, 0, 1.0, symbol=symbol) for n, symbol in enumerate(symbols)
        ],
        "subscriptions": [
            {"subscription_id": n, "stream_name": s} for n, s in enumerate(streams)
        ],
    }
    return tables, "log_offset symbol", [(0, "ÄUSD"), (1, "äusd")]


@case
def rollup_candles():
    candles = [candle(50, 2.0), candle(60, 8.0, volume=0.0), candle(70, low=NAN)]
    expected = [(60, T(0), 2.0, 2.0, 2.0, 1), (60, T(60), None, 8.0, 8.0, 1)]
    expected += [(width, T(0), 2.0, 2.0, 8.0, 2) for width in (300, 3600, DAY)]
    return (
        {"stored_candles": candles},
        "width_s period_start vwap open close candles",
        expected,
    )


@case
def gap_filled_candles():
    candles = [
        candle(-20, 9.0),
        candle(10, 1.0, close=2.0),
        candle(25, 7.0),
        candle(30, 3.0),
    ]
    expected = [(T(-20), 9.0, 9.0, 1, False), (T(10), 1.0, 1.0, 1, False)]
    expected += [(T(20), None, 2.0, 0, True), (T(30), 3.0, 3.0, 1, False)]
    return (
        {"stored_candles": candles},
        "window_start vwap open trade_count filled",
        expected,
    )


@case
def tick_bars():
    trades = [trade(0, 2, 500.0), *(trade(n, 1, float(n)) for n in range(1, 101))]
    expected = [(1, 100, 1.0, 100.0, 50.5), (2, 1, 500.0, 500.0, 500.0)]
    return {"raw_trades": trades}, "bar_no trade_count open close vwap", expected


@case
def candle_freshness():
    messages = [make_message_json(0), make_message_json(10), make_message_json(0), "{"]
    tables = {"candle_messages": make_log_rows("message", *messages, first_offset=15)}
    return tables, "candles mean_delay_s max_delay_s resent_candles", [(2, 0.5, 5.0, 1)]


@case
def audit_stored_candles():
    candles = [
        candle(0, vwap=100.00000001),
        candle(10, vwap=100.000001),
        candle(20, 0.0),
    ]
    candles += [
        candle(31),
        candle(40, open=101.0, volume=0.0),
        candle(50, 0.0, high=INF),
    ]
    expected = [(T(10), "vwap"), (T(20), "price"), (T(31), "window"), (T(40), "range")]
    expected += [(T(40), "activity"), (T(50), "not_finite")]
    return {"stored_candles": candles}, "window_start rule", expected


@case
def stream_sliding_vwap():
    trades = [trade(1, 9.999, 1.0), trade(2, 10, 4.0, 2.0), trade(3, 25, 9.0)]
    expected = [(T(-50), T(10), 1.0, 1), (T(-40), T(20), 3.0, 2)]
    return {"raw_trades": trades}, "window_start window_end vwap trade_count", expected


@case
def scrape_availability():
    bodies = {0: "up 1\n", 5: None, 10: "up 1", 59: "<html>\n", 60: "up 1\n"}
    target = {"job_name": "producer", "instance": "one"}
    scrapes = [
        target | {"scrape_id": s, "scraped_at": T(s), "body": bodies[s]} for s in bodies
    ]
    expected = [(T(0), 4, 1, 1, 1, 0.25), (T(60), 1, 0, 0, 0, 1.0)]
    columns = "minute_start scrapes no_answer cut_short bad_line availability"
    return {"metric_scrapes": scrapes}, columns, expected


@case
def scrape_gaps():
    samples = series(CONNECTED, {0: 1, 7.5: 1, 12: NAN, 15.001: 1, 30.001: None})
    expected = [(T(7.5), T(15.001), 7.501), (T(15.001), None, 15.0)]
    return {"metric_samples": samples}, "last_seen next_seen gap_s", expected


@case
def health_status_episodes():
    samples = series(RECONNECTS, {0: 0, 5: 1, 10: NAN, DAY: 9, DAY + 5: 10})
    expected = [
        (T(0), T(5), "green", 1),
        (T(5), T(DAY + 5), "yellow", 2),
        (T(DAY + 5), None, "red", 1),
    ]
    return (
        {"metric_samples": samples * 2},
        "started_at ended_at status samples",
        expected,
    )


@case
def downsample_metrics():
    samples = series(PUBLISHED, {0: 10, 299: 14, 300: 20, 305: 2}) + series(
        CONNECTED, {0: 1}
    )
    expected = [
        (PUBLISHED, T(0), 2, 12.0, 14.0, 4.0),
        (PUBLISHED, T(300), 2, 11.0, 2.0, 8.0),
    ]
    expected += [(CONNECTED, T(0), 1, 1.0, 1.0, None)]
    columns = "metric period_start samples mean_value end_value increase"
    return {"metric_samples": samples * 2}, columns, expected


@case
def lateness_by_delay():
    trades = [trade(1, 15, 1.0), trade(2, 9, 1.0), trade(3, 0, 1.0), trade(4, -15, 1.0)]
    expected = [(delay, 3, 2) for delay in (0, 1, 2, 5)] + [
        (10, 1, 1),
        (30, 0, 0),
        (60, 0, 0),
    ]
    return (
        {"raw_trades": trades},
        "delay_s dropped_trades harmed_candles",
        [*expected, (300, 0, 0)],
    )


@case
def trade_id_gaps():
    trades = [
        trade(n, n, 1.0, agg_trade_id=trade_id)
        for n, trade_id in enumerate([0, 4, 6, 5, 9, 6])
    ]
    columns = "first_missing last_missing missing time_before time_after"
    return {"raw_trades": trades}, columns, [(7, 8, 2, millis(2), millis(4))]


@case
def feed_latency():
    appended_at = T(0.0109)
    trades = [
        trade(n, 0, 1.0, event_time=millis(0) + n, appended_at=appended_at)
        for n in range(1, 21)
    ]
    expected = [
        ("exchange", 1, 10, 19, 20),
        ("transport", -10, -1, 8, 9),
        ("total", 10, 10, 10, 10),
    ]
    return {"raw_trades": trades}, "leg min_ms p50_ms p95_ms p99_ms", expected


@case
def connection_outages():
    kinds = ["close", "open", "close", "error", "close", None]
    events = [make_event(n, n, kind) for n, kind in enumerate(kinds)]
    events += [make_event(6, 9.5, "open", run=2), make_event(7, 11, "close", run=2)]
    expected = [(2, T(9.5), 7.5, True, 1), (7, None, None, None, 0)]
    return (
        {"connection_events": events * 2},
        "event_id ended_at duration_s restarted errors",
        expected,
    )


@case
def connection_traffic():
    tables = {
        "connection_events": [
            make_event(1, 0, "open"),
            make_event(2, 5, "close"),
            make_event(3, 8, "open"),
        ],
        "feed_frames": make_received_frames(
            (0, make_frame_json()), (4.999, "{"), (5, make_frame_json())
        ),
    }
    expected = [(1, T(5), 2, 1, 1, T(4.999)), (3, None, 0, 0, 0, None)]
    return (
        tables,
        "event_id ended_at frames trades parse_errors last_frame_at",
        expected,
    )


@case
def fit_memory_growth():
    samples = series(PRODUCER_MEMORY, {5 * n: 1000 + 10 * n for n in range(19)})
    samples += series(PUBLISHED, {0: 7, 45: 6})
    expected = [(2, 10, T(45), 1135.0, 7200.0)]
    return (
        {"metric_samples": samples},
        "life_no samples first_ts mean_bytes bytes_per_hour",
        expected,
    )


@case
def order_flow():
    trades = [trade(1, 0, 2.0, 3.0, buyer_is_market_maker=False), trade(2, 59.999, 4.0)]
    trades += [trade(3, 60, 1.0, buyer_is_market_maker=None, first_trade_id=0)]
    expected = [(T(0), 0.75, 0.0, 10.0, 6), (T(60), None, 1.0, 1.0, 0)]
    return (
        {"raw_trades": trades},
        "minute_start buy_share unknown_volume notional fills",
        expected,
    )


@case
def volume_profile():
    trades = [
        trade(1, 0, 0.9999),
        trade(2, 0, 1.0),
        trade(3, 0, 1.001, 2.0),
        trade(4, 0, 0.0),
    ]
    expected = [(-1, exp(-0.001), 1, 0.25, 0.25), (0, 1.0, 2, 0.75, 1.0)]
    return (
        {"raw_trades": trades},
        "band band_low trade_count volume_share cumulative_share",
        expected,
    )


@case
def largest_trades():
    trades = [trade(n, 0, 2.0) for n in range(1, 12)]
    trades += [trade(12, 0, 99.0, agg_trade_id=1), trade(13, 0, 1.0, 3.0)]
    expected = [(1, 13, 3.0), *((n + 1, n, 2.0) for n in range(1, 10))]
    return {"raw_trades": trades}, "place log_offset notional", expected


@case
def trade_vs_prior_vwap():
    trades = [
        trade(1, DAY, 3.0),
        trade(2, 10, 6.0),
        trade(3, 0, 1.0),
        trade(4, 9.999, 4.0, 2.0),
    ]
    expected = [(1, T(10), 0.5), (2, T(0), 2.0), (3, None, None), (4, None, None)]
    return {"raw_trades": trades}, "log_offset prior_start price_ratio", expected


@case
def trade_markouts():
    trades = [trade(1, 0, 100.0), trade(2, 10, 150.0), trade(3, 10, 101.0)]
    expected = [(1, 101.0, -100.0, None), (2, None, None, None), (3, None, None, None)]
    return (
        {"raw_trades": trades},
        "log_offset price_10s markout_10s price_60s",
        expected,
    )


@case
def price_outliers():
    prices = [97.9, 98.0, 100.0, 101.0, 102.0, 102.1]
    trades = [trade(n, 0, price) for n, price in enumerate(prices)]
    trades += [trade(n, 60, 10.0**n) for n in range(6, 10)]
    expected = [(0, 100.0, 6), (5, 100.0, 6)]
    return {"raw_trades": trades}, "log_offset median_price group_size", expected


@case
def daily_running_vwap():
    candles = [
        candle(-20, 1.0),
        candle(-10, 5.0, volume=3.0),
        candle(0, 2.0, volume=0.0),
    ]
    expected = [
        (T(-20), 1.0, 1.0, 1.0),
        (T(-10), 4.0, 1.0, 5.0),
        (T(0), None, 2.0, 2.0),
    ]
    return (
        {"stored_candles": candles},
        "window_start day_vwap day_open day_high",
        expected,
    )


@case
def moving_price_bands():
    expected = [(None, None, None)] * 19 + [(10.0, 14.0, 6.0)] * 2
    tables = {"stored_candles": make_candles_from_closes(*[8, 12] * 10, 0, 8)}
    return tables, "middle_band upper_band lower_band", expected


@case
def realized_volatility():
    candles = [*make_candles_from_closes(1, 2, 0, 0.5), candle(3600, 9.0)]
    expected = [(T(0), 2, hypot(log(2), log(4)), log(4)), (T(3600), 0, None, None)]
    return (
        {"stored_candles": candles},
        "hour_start return_count volatility largest_move",
        expected,
    )


@case
def top_movers():
    last_closes = {
        "a": 2,
        "B": 2,
        "C": 3,
        "D": 4,
        "E": 5,
        "F": 6,
        "flat": 1,
        "down": 0.5,
    }
    candles = [
        row
        for symbol, close in last_closes.items()
        for row in make_candles_from_closes(1, close, symbol=symbol)
    ]
    expected = [
        *(("gainer", rank, s) for rank, s in enumerate("FEDCB", 1)),
        ("loser", 1, "down"),
    ]
    return {"stored_candles": candles}, "side place symbol", expected


@case
def max_drawdown():
    candles = make_candles_from_closes(8, 8, 4, 4, 8, 16, 8) + make_candles_from_closes(
        1, 1, 2, symbol="UP"
    )
    expected = [("AAAUSD", 0.5, T(0), T(20), T(40)), ("UP", 0.0, None, None, None)]
    return (
        {"stored_candles": candles},
        "symbol drawdown peak_at trough_at recovered_at",
        expected,
    )


@case
def direction_streaks():
    candles = [
        candle(0),
        candle(10, close=101.0),
        candle(20, close=99.0),
        candle(40, close=99.0),
    ]
    expected = [
        (T(0), T(10), "up", 2),
        (T(20), T(20), "down", 1),
        (T(40), T(40), "down", 1),
    ]
    return (
        {"stored_candles": candles},
        "first_start last_start direction candles",
        expected,
    )


@case
def fit_price_impact():
    trades = [
        trade(2 * n + step, 10 * n, price, buyer_is_market_maker=n % 2 == 0)
        for n in range(10)
        for step, price in enumerate((1.0, 5.0 if n % 2 else exp(-0.002)))
    ]
    return (
        {"raw_trades": trades},
        "windows slope intercept r_squared",
        [(10, 120.0, -20.0, 1.0)],
    )


@case
def backtest_trend_rules():
    """Only the 30-candle rules open a position on day one; the shortest fast window breaks the tie."""
    candles = [
        *make_candles_from_closes(*[100] * 29, 110, 121),
        candle(DAY, 242.0),
        candle(DAY + 10, 242.0),
    ]
    expected = [(date(2024, 1, 2), 5, 30, log(2), 0, log(2))]
    return (
        {"stored_candles": candles},
        "trade_date fast slow net_return switches hold_return",
        expected,
    )


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory):
    """Run the selected cases concurrently, since a job on tables this small uses only one core."""

    def run_case(name: str, data_dir) -> list[tuple]:
        tables, columns, _ = CASES[name]()
        result_df = catalog.JOBS[name](spark, write_tables(data_dir, **tables))
        return to_sorted_tuples(result_df.select(*columns.split()))

    items = [item for item in request.session.items if item.path == request.path]
    job_names = [item.callspec.params["name"] for item in items]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), CASES[name]()[2])
