"""GARCH(1,1) with variance targeting, fitted per symbol by grid search.

With ``V`` the mean squared return, the conditional variance is ``V + alpha * E / (1 - beta)``,
where ``E`` is the exponential moving average, with decay ``beta``, of the earlier squared returns
minus ``V``. One average per ``beta`` is therefore enough to evaluate the whole grid, and a
symbol's blocks can be scored in parallel.
"""

import json
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tickloom.functions.market import CANDLE_SECONDS
from tickloom.functions.times import DAY, add_seconds
from tickloom.operators.blocks import BLOCK, time_blocks
from tickloom.operators.indicators import valid_closes
from tickloom.operators.ranking import top_n_per_group
from tickloom.operators.recurrences import State, run_recurrence
from tickloom.operators.scans import overall_sum, previous_non_null, scan
from tickloom.operators.smoothing import ExponentialAverage, Smoothing
from tickloom.schemas import DOUBLE, LONG, build_schema
from tickloom.session import checkpoint_dataframe

MIN_RETURNS = 30

# alpha and beta are multiples of 1 / GRID_STEPS, with alpha + beta < 1.
GRID_STEPS = 20

_GRID = [
    (alpha, beta) for alpha in range(GRID_STEPS) for beta in range(GRID_STEPS - alpha)
]
_AVERAGES = {
    f"beta_{step}": ExponentialAverage("excess", 1 - step / GRID_STEPS)
    for step in range(GRID_STEPS)
}
_SCORES_SCHEMA = build_schema(
    return_count=LONG,
    mean_square=DOUBLE,
    losses=ArrayType(DOUBLE),
    variances=ArrayType(DOUBLE),
)


def fit_garch(candles: DataFrame, width_s: int = CANDLE_SECONDS) -> DataFrame:
    """Return each symbol's grid point with the lowest Gaussian loss and its variance forecast."""
    returns = _with_excess_squared_returns(
        checkpoint_dataframe(_squared_returns(candles, width_s))
    )
    candidates = (
        run_recurrence(
            returns,
            ["symbol"],
            ["at"],
            _GarchGridScorer(_AVERAGES, from_zero=True),
            _SCORES_SCHEMA,
        )
        .select("*", F.posexplode("losses").alias("point", "loss"))
        .groupBy("symbol", "return_count", "point")
        .agg(
            F.max("mean_square").alias("mean_square"),
            (F.sum("loss") / F.col("return_count")).alias("loss"),
            F.max_by(F.get("variances", "point"), BLOCK).alias("next_variance"),
        )
    )
    grid_point = F.get(
        F.from_json(F.lit(json.dumps(_GRID)), "array<array<int>>"), "point"
    )
    return top_n_per_group(candidates, ["symbol"], ["loss", "point"], 1).select(
        "symbol",
        "return_count",
        "mean_square",
        (grid_point[0] / GRID_STEPS).alias("alpha"),
        (grid_point[1] / GRID_STEPS).alias("beta"),
        "loss",
        "next_variance",
    )


def _squared_returns(candles: DataFrame, width_s: int) -> DataFrame:
    """Square the log returns, in basis points, between candles in consecutive windows."""
    lagged_df = scan(
        time_blocks(valid_closes(candles), "window_start", DAY),
        ["symbol"],
        ["window_start"],
        start_before=previous_non_null("window_start"),
        close_before=previous_non_null("close"),
    )
    return_bps = 10_000 * F.log(F.col("close") / F.col("close_before"))
    return lagged_df.where(
        add_seconds("start_before", width_s) == F.col("window_start")
    ).select(
        "symbol",
        BLOCK,
        F.unix_micros("window_start").alias("at"),
        (return_bps**2).alias("square"),
    )


def _with_excess_squared_returns(squared_returns: DataFrame) -> DataFrame:
    """Filter to symbols that can be fitted; add the mean squared return and the excess over it."""
    totals = {"return_count": overall_sum(F.lit(1)), "total": overall_sum("square")}
    return (
        scan(squared_returns, ["symbol"], ["at"], **totals)
        .where((F.col("return_count") >= MIN_RETURNS) & (F.col("total") > 0))
        .withColumn("mean_square", F.col("total") / F.col("return_count"))
        .withColumn("excess", F.col("square") - F.col("mean_square"))
        .drop("total")
    )


class _GarchGridScorer(Smoothing):
    def finish(self, block: pa.Table, state: State) -> Mapping[str, ArrayLike]:
        """Return one row with the block's total loss and final variance for every grid point."""
        alpha, beta = np.transpose(_GRID)
        excess_variances = (alpha / (GRID_STEPS - beta))[:, None] * self.paths(
            block, state
        )[beta]
        variances = block["mean_square"][0].as_py() + excess_variances
        forecasts = variances[:, :-1]
        return {
            "return_count": block["return_count"][:1],
            "mean_square": block["mean_square"][:1],
            "losses": [
                (np.log(forecasts) + block["square"].to_numpy() / forecasts).sum(axis=1)
            ],
            "variances": [variances[:, -1]],
        }
