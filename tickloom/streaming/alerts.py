"""Alerts on price jumps between consecutive trades, with a cooldown after each alert.

A stateful operator would send all trades of a hot symbol to one task. Instead, each batch is
processed in parallel blocks, and a state table stores each symbol's last price and last alert.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.market import is_positive_trade
from tickloom.functions.numbers import floor_div
from tickloom.functions.times import HOUR, MINUTE
from tickloom.operators.blocks import BLOCK, balanced_blocks
from tickloom.operators.recurrences import State, find_chain_roots, run_recurrence
from tickloom.operators.scans import previous_non_null, running_max, scan
from tickloom.schemas import DOUBLE, LONG, STRING, build_schema
from tickloom.session import cached
from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.logs import ParquetLog
from tickloom.streaming.runtime import Job

JUMP_UP_RATIO = 1.005
JUMP_DOWN_RATIO = 0.995
COOLDOWN_SECONDS = MINUTE

ALERT_SCHEMA = build_schema(
    log_offset=LONG, symbol=STRING, trade_time=LONG, price=DOUBLE, previous_price=DOUBLE
)
_JUMP_SCHEMA = build_schema(
    log_offset=LONG, trade_time=LONG, price=DOUBLE, previous_price=DOUBLE
)
_STATE_SCHEMA = build_schema(
    symbol=STRING, log_offset=LONG, price=DOUBLE, alerted_at=LONG
)


def build_price_alerts_job(
    trades: DataFrame,
    alert_log: ParquetLog,
    folder: str,
    cooldown_s: int = COOLDOWN_SECONDS,
) -> Job:
    """Build a job that alerts on price jumps over 0.5%, at most once per symbol per ``cooldown_s``."""
    state_table = KeyedTable(
        trades.sparkSession, f"{folder}/symbols", _STATE_SCHEMA, ["symbol"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if state_table.has_applied(batch_id):
            return
        with (
            cached(
                batch.unionByName(state_table.read(), allowMissingColumns=True)
            ) as prices,
            cached(_detect_price_jumps(prices)) as jumps,
            cached(_apply_cooldown(jumps, cooldown_s)) as alerts,
        ):
            alert_log.append(alerts, batch_id)
            state_table.overwrite(_compute_next_state(prices, alerts), batch_id)

    positive_trades = trades.where(is_positive_trade()).select(
        "log_offset", "symbol", "trade_time", "price"
    )
    return Job.for_each_batch(positive_trades, process_batch, folder)


def _detect_price_jumps(prices: DataFrame) -> DataFrame:
    """Return each symbol's price jumps, preceded by its last alert with a null previous price."""
    price = F.col("price")
    previous_price = F.col("previous_price")
    is_jump = (price > previous_price * JUMP_UP_RATIO) | (
        price < previous_price * JUMP_DOWN_RATIO
    )
    blocks = balanced_blocks(prices, "log_offset")
    return (
        scan(
            blocks, ["symbol"], ["log_offset"], previous_price=previous_non_null(price)
        )
        .where(is_jump | F.col("alerted_at").isNotNull())
        .withColumn("trade_time", F.coalesce("trade_time", "alerted_at"))
    )


def _apply_cooldown(jumps: DataFrame, cooldown_s: int) -> DataFrame:
    """Filter out jumps that fall within a cooldown period.

    A jump can only trigger an alert if its trade time exceeds that of all preceding jumps. This
    leaves at most one candidate per millisecond, in time order, bounding the size of an hourly block.
    """
    sort_key = F.struct("trade_time", -F.col("log_offset"))
    candidates = (
        scan(jumps, ["symbol"], ["log_offset"], newest=running_max(sort_key))
        .where(F.col("newest") == sort_key)
        .select(*ALERT_SCHEMA.names, floor_div("trade_time", HOUR * 1000).alias(BLOCK))
    )
    alerts = run_recurrence(
        candidates,
        ["symbol"],
        ["trade_time"],
        _CooldownRecurrence(cooldown_s * 1000),
        _JUMP_SCHEMA,
    )
    return alerts.dropna(subset="previous_price").select(*ALERT_SCHEMA.names)


@dataclass(frozen=True)
class _CooldownRecurrence:
    """Recurrence whose state is the end time of the current cooldown.

    A carried-over cooldown covers only a prefix of a block, so the block's first alert must be one
    of its leading jumps. The summary maps each of these to the resulting final cooldown end time.
    """

    pause_ms: int

    def summarise(self, block: pa.Table) -> ArrayLike:
        times = block["trade_time"].to_numpy()
        next_indices = np.searchsorted(times, times + self.pause_ms)
        last_indices, _ = find_chain_roots(
            np.where(next_indices < len(times), next_indices, np.arange(len(times)))
        )
        prefix = slice(next_indices[0] + 1)
        return [times[prefix], times[last_indices[prefix]] + self.pause_ms]

    def advance(self, state: State, summary: np.ndarray) -> State:
        first_alert_times, cooldown_ends = summary
        index = self._first_after(state, first_alert_times)
        return [cooldown_ends[index]] if index < len(cooldown_ends) else state

    def finish(self, block: pa.Table, state: State) -> Mapping[str, ArrayLike]:
        times = block["trade_time"].to_numpy()
        alert_mask = np.zeros(len(times), dtype=bool)
        index = self._first_after(state, times)
        while index < len(times):
            alert_mask[index] = True
            index = np.searchsorted(times, times[index] + self.pause_ms)
        return {name: block[name].filter(alert_mask) for name in _JUMP_SCHEMA.names}

    @staticmethod
    def _first_after(state: State, times: np.ndarray) -> int:
        return np.searchsorted(times, state[0]) if state else 0


def _compute_next_state(prices: DataFrame, alerts: DataFrame) -> DataFrame:
    alert_times = alerts.select("symbol", F.col("trade_time").alias("alerted_at"))
    return (
        prices.unionByName(alert_times, allowMissingColumns=True)
        .groupBy("symbol")
        .agg(
            F.max("log_offset").alias("log_offset"),
            F.max_by("price", "log_offset").alias("price"),
            F.max("alerted_at").alias("alerted_at"),
        )
    )
