"""Compute co-moments of all symbols' minute returns as a tiled matrix product.

Symbols are numbered and partitioned into tiles, and time is partitioned into spans. One task
multiplies two tiles over one span, and a second step merges the spans of each pair of tiles.
Each symbol pair is thus a matrix cell rather than a DataFrame row, and task memory is bounded
by the tile and span sizes regardless of the number of symbols or the length of the history.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.numbers import floor_div
from tickloom.functions.times import MINUTE, period_number
from tickloom.operators.indicators import valid_closes
from tickloom.schemas import BINARY, LONG, build_schema

TILE_SYMBOLS = 256
SPAN_MINUTES = 4096

# Centred sums of squares this small relative to the raw sums are treated as round-off error.
_ROUNDOFF_TOLERANCE = 1e-13


class Moments(NamedTuple):
    """Pairwise statistics for row symbol x and column symbol y over their shared minutes."""

    count: np.ndarray
    mean_x: np.ndarray
    mean_y: np.ndarray
    squares_x: np.ndarray
    squares_y: np.ndarray
    products: np.ndarray


class Tile(NamedTuple):
    """The :class:`Moments` of two contiguous symbol ID ranges, on or above the diagonal."""

    rows: np.ndarray
    columns: np.ndarray
    moments: Moments

    @property
    def is_diagonal(self) -> bool:
        return self.rows[0] == self.columns[0]


def minute_returns(candles: DataFrame) -> DataFrame:
    """Compute each symbol's close-to-close log return (``change``) for each ``minute``."""
    is_shifted = F.col("shift") == 1
    start = F.col("window_start")
    close, previous_close = (
        F.max_by("close", F.when(condition, start))
        for condition in (~is_shifted, is_shifted)
    )
    return (
        valid_closes(candles)
        .withColumn("shift", F.explode(F.lit([0, 1])))
        .groupBy(
            "symbol", (period_number(start, MINUTE) + F.col("shift")).alias("minute")
        )
        .agg(F.log(close / previous_close).alias("change"))
        .where(F.col("change").isNotNull())
    )


def map_tiles(
    returns: DataFrame,
    num_symbols: int,
    tile_func: Callable[[Tile], pa.RecordBatch],
    schema: StructType,
    tile_symbols: int = TILE_SYMBOLS,
    span_minutes: int = SPAN_MINUTES,
) -> DataFrame:
    """Apply ``tile_func`` to each tile on or above the diagonal and return the resulting rows.

    ``returns`` must identify each symbol by a ``list_no`` from 1 to ``num_symbols``.
    """
    num_tiles = max(math.ceil(num_symbols / tile_symbols), 1)
    width = max(math.ceil(num_symbols / num_tiles), 1)
    point = F.struct(F.pmod("minute", F.lit(span_minutes)).alias("slot"), "change")
    sparse_rows = (
        returns.groupBy("list_no", floor_div("minute", span_minutes).alias("span"))
        .agg(F.collect_list(point).alias("points"))
        .select(
            "span",
            floor_div(F.col("list_no") - 1, width).alias("tile"),
            F.pmod(F.col("list_no") - 1, F.lit(width)).alias("lane"),
            F.col("points.slot").cast("array<int>").alias("slots"),
            F.col("points.change").alias("changes"),
            F.explode(F.sequence(F.lit(0), F.lit(num_tiles - 1))).alias("other"),
        )
        .withColumns(
            {"upper": F.least("tile", "other"), "lower": F.greatest("tile", "other")}
        )
    )

    def compute_span_moments(group: pa.Table) -> pa.Table:
        row_tile = group["upper"][0]
        column_tile = group["lower"][0]
        left, right = (
            _to_dense_matrix(
                group.filter(pc.equal(group["tile"], tile)), width, span_minutes
            )
            for tile in (row_tile, column_tile)
        )
        serialized = np.stack(_compute_moments(left, right)).tobytes()
        return pa.table(
            {"upper": [row_tile], "lower": [column_tile], "moments": [serialized]}
        )

    def merge_and_apply(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        span_moments = (
            Moments(*np.frombuffer(serialized.as_py()).reshape(-1, width, width))
            for batch in batches
            for serialized in batch["moments"]
        )
        rows, columns = (tile.as_py() * width + np.arange(1, width + 1) for tile in key)
        yield tile_func(Tile(rows, columns, reduce(_merge_moments, span_moments)))

    return (
        sparse_rows.groupBy("upper", "lower", "span")
        .applyInArrow(
            compute_span_moments, build_schema(upper=LONG, lower=LONG, moments=BINARY)
        )
        .groupBy("upper", "lower")
        .applyInArrow(merge_and_apply, schema)
    )


def _to_dense_matrix(
    sparse_rows: pa.Table, width: int, span_minutes: int
) -> np.ndarray:
    """Convert sparse rows to a symbol-by-minute matrix, with NaN for missing returns."""
    matrix = np.full((width, span_minutes), np.nan)
    row_indices = np.repeat(
        sparse_rows["lane"].to_numpy(),
        pc.list_value_length(sparse_rows["slots"]).to_numpy(),
    )
    column_indices, returns = (
        pc.list_flatten(sparse_rows[name]).to_numpy() for name in ("slots", "changes")
    )
    matrix[row_indices, column_indices] = returns
    return matrix


def _centre_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a 0/1 presence mask, the row means and the mean-centred values."""
    is_present = ~np.isnan(matrix)
    mean = np.nansum(matrix, axis=1) / np.maximum(is_present.sum(axis=1), 1)
    return (
        is_present.astype(float),
        mean,
        np.where(is_present, matrix - mean[:, None], 0.0),
    )


def _compute_moments(left: np.ndarray, right: np.ndarray) -> Moments:
    is_shared = ~np.isnan(left).all(axis=0) & ~np.isnan(right).all(axis=0)
    mask_x, centre_x, x = _centre_rows(left[:, is_shared])
    mask_y, centre_y, y = _centre_rows(right[:, is_shared])
    count = mask_x @ mask_y.T
    shift_x, shift_y = (
        total / np.maximum(count, 1) for total in (x @ mask_y.T, mask_x @ y.T)
    )

    def centre_sum_of_squares(raw_sum: np.ndarray, shift: np.ndarray) -> np.ndarray:
        centred_sum = raw_sum - count * shift**2
        return np.where(centred_sum > _ROUNDOFF_TOLERANCE * raw_sum, centred_sum, 0.0)

    return Moments(
        count,
        centre_x[:, None] + shift_x,
        centre_y[None, :] + shift_y,
        centre_sum_of_squares(x**2 @ mask_y.T, shift_x),
        centre_sum_of_squares(mask_x @ (y**2).T, shift_y),
        x @ y.T - count * shift_x * shift_y,
    )


def _merge_moments(a: Moments, b: Moments) -> Moments:
    """Merge the moments of two disjoint sets of minutes (Chan, Golub and LeVeque, 1979)."""
    count = a.count + b.count
    fraction_b = b.count / np.maximum(count, 1)
    delta_x = b.mean_x - a.mean_x
    delta_y = b.mean_y - a.mean_y
    weight = a.count * fraction_b
    return Moments(
        count,
        a.mean_x + fraction_b * delta_x,
        a.mean_y + fraction_b * delta_y,
        a.squares_x + b.squares_x + weight * delta_x**2,
        a.squares_y + b.squares_y + weight * delta_y**2,
        a.products + b.products + weight * delta_x * delta_y,
    )
