"""Market regimes: k-means over the activity and price range of all symbol-minutes.

MLlib's k-means initialisation depends on partitioning and may converge to a poor local optimum.
This module bins the points into a bounded grid, tries multiple initialisations on the weighted
cells, and refines the best one on the full dataset. The result depends only on the data.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.market import is_finite_candle
from tickloom.functions.times import MINUTE, period_start
from tickloom.session import checkpoint_dataframe

NUM_REGIMES = 4
NUM_INITIALISATIONS = 24

# Stop iterating once the centres move less than this many standard deviations.
CONVERGENCE_TOLERANCE = 2e-3

# Cells are 1/16 standard deviation wide at the mean and widen outwards. With 10**12 values,
# no absolute z-score can exceed 10**6, so the grid has fewer than 500 cells per axis.
CELLS_PER_STDDEV = 16

# Summation order varies between runs; rounding keeps floating-point noise out of the model.
DECIMALS = 9

_FEATURES = {"x": "activity", "y": "spread"}


class Regimes(NamedTuple):
    """Labelled minutes, per-feature mean and standard deviation, and standardised centres."""

    minutes: DataFrame
    scaling: dict[str, dict[str, float]]
    centres: list[list[float]]


def cluster_regimes(candles: DataFrame, k: int = NUM_REGIMES) -> Regimes:
    """Cluster symbol-minutes into ``k`` regimes, numbered by ascending activity."""
    minutes = checkpoint_dataframe(_minute_features(candles))
    scaling = _compute_scaling_stats(minutes)
    points = minutes.withColumns(
        {axis: _standardise(name, **scaling[name]) for axis, name in _FEATURES.items()}
    )
    centres = _refine_centres(points, _best_initial_centres(points, k), k)
    labelled = points.select(
        *minutes.columns, _nearest_centre(centres.used).alias("regime")
    )
    return Regimes(labelled, scaling, centres.means.tolist())


class _Centres(NamedTuple):
    """The centres used in the last assignment step, and the resulting cluster means."""

    used: np.ndarray
    means: np.ndarray


def _minute_features(candles: DataFrame) -> DataFrame:
    has_valid_range = (F.col("low") > 0) & (F.col("low") <= F.col("high"))
    return (
        candles.where(is_finite_candle() & (F.col("trade_count") > 0) & has_valid_range)
        .groupBy("symbol", period_start("window_start", MINUTE).alias("minute_start"))
        .agg(
            F.log(F.sum(F.col("trade_count").cast("double"))).alias("activity"),
            F.log1p(10_000 * F.log(F.max("high") / F.min("low"))).alias("spread"),
        )
    )


def _compute_scaling_stats(minutes: DataFrame) -> dict[str, dict[str, float]]:
    def mean_and_stddev(name: str) -> Column:
        stddev = F.when(F.min(name) < F.max(name), F.stddev_pop(name)).otherwise(0.0)
        return F.struct(F.avg(name).alias("mean"), stddev.alias("deviation")).alias(
            name
        )

    return (
        minutes.agg(*map(mean_and_stddev, _FEATURES.values()))
        .first()
        .asDict(recursive=True)
    )


def _standardise(name: str, mean: float, deviation: float) -> Column:
    return (F.col(name) - mean) / deviation if deviation else F.lit(0.0)


def _best_initial_centres(points: DataFrame, k: int) -> np.ndarray:
    """Return the lowest-cost centres from multiple k-means runs on the weighted grid cells."""
    cell_keys = [
        F.round(CELLS_PER_STDDEV * F.asinh(axis)).alias(f"{axis}_cell") for axis in "xy"
    ]
    cells = (
        points.groupBy(*cell_keys).agg(F.avg("x"), F.avg("y"), F.count("*")).collect()
    )
    if not cells:
        return np.zeros((1, 2))
    grid = np.array(sorted(cells))
    cell_means = grid[:, 2:4].round(DECIMALS)
    weights = grid[:, 4]
    rng = np.random.default_rng(0)
    runs = (
        _weighted_kmeans(cell_means, weights, k, rng)
        for _ in range(NUM_INITIALISATIONS)
    )
    return min(runs, key=lambda run: run[0])[1]


def _weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means once with k-means++ initialisation; return the cost and centres."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centres) ** 2).sum(axis=2)

    centres, seed_weights = np.empty((0, 2)), weights
    while len(centres) < k and seed_weights.any():
        centres = np.vstack(
            [
                centres,
                points[rng.choice(len(points), p=seed_weights / seed_weights.sum())],
            ]
        )
        seed_weights = weights * squared_distances(centres).min(axis=1)
    while True:
        membership = (
            squared_distances(centres).argmin(axis=1)
            == np.arange(len(centres))[:, None]
        ) * weights
        membership = membership[membership.any(axis=1)]
        centres, prev_centres = (
            membership @ points / membership.sum(axis=1, keepdims=True),
            centres,
        )
        if centres.shape == prev_centres.shape and np.allclose(
            centres, prev_centres, 0, 10**-DECIMALS
        ):
            break
    return weights @ squared_distances(centres).min(axis=1), centres


def _refine_centres(points: DataFrame, centres: np.ndarray, k: int) -> _Centres:
    """Run Lloyd's algorithm on all points, splitting clusters if there are fewer than ``k``."""
    point = F.struct("x", "y")
    while True:
        clusters = sorted(
            points.groupBy(_nearest_centre(centres).alias("number"))
            .agg(
                F.avg("x"),
                F.avg("y"),
                F.min(point).alias("least"),
                F.max(point).alias("most"),
            )
            .collect()
        )
        used_centres = centres[[cluster.number for cluster in clusters]]
        means = (
            np.array([cluster[1:3] for cluster in clusters])
            .reshape(-1, 2)
            .round(DECIMALS)
        )
        splittable = [
            i for i, cluster in enumerate(clusters) if cluster.least != cluster.most
        ]
        if len(clusters) < k and splittable:
            to_split = clusters[splittable[0]]
            centres = np.vstack(
                [np.delete(means, splittable[0], axis=0), to_split.least, to_split.most]
            )
        elif np.abs(means - used_centres).max(initial=0) > CONVERGENCE_TOLERANCE:
            centres = means
        else:
            break
    activity_order = np.lexsort(means.T[::-1])
    return _Centres(used_centres[activity_order], means[activity_order])


def _nearest_centre(centres: np.ndarray) -> Column:
    offsets = [(F.col("x") - x, F.col("y") - y) for x, y in centres.tolist()]
    squared_distances = F.array(*(dx * dx + dy * dy for dx, dy in offsets)).cast(
        "array<double>"
    )
    return (
        F.array_position(squared_distances, F.array_min(squared_distances)) - 1
    ).cast("int")
