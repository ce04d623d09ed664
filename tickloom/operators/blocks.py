"""Split ordered rows into blocks so that no task has to hold all rows of a skewed key.

Each strategy adds a ``block`` column that is non-decreasing in sort order. Blocks only affect
how work is distributed: :mod:`tickloom.operators.scans` gives the same result for any split.
"""

import json
import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import INFINITY
from tickloom.functions.times import HOUR, period_number
from tickloom.session import checkpoint_dataframe

BLOCK = "block"

BLOCKS_PER_PARTITION = 4
MAX_QUANTILES = 1024
SORTED_BLOCK_ROWS = 2**18

_EXACT_AS_DOUBLE = 2**53


def time_blocks(rows: DataFrame, time: str, seconds: int = HOUR) -> DataFrame:
    """Assign fixed-duration blocks, for time series with a regular interval.

    An hour holds 360 candles per symbol or 720 samples per metric, regardless of how active
    the symbol or instance is.
    """
    return rows.withColumn(BLOCK, period_number(time, seconds))


def balanced_blocks(rows: DataFrame, order: str, ties: str | None = None) -> DataFrame:
    """Assign blocks of roughly equal size along a numeric column, for bursty data.

    Quantiles of ``order`` are computed in one pass, making each block a fraction of an unskewed
    shuffle partition. A value frequent enough to be a quantile is split further by ``ties``,
    the secondary sort column. Neither column may contain null or NaN.
    """
    target_blocks = BLOCKS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_buckets = min(target_blocks, MAX_QUANTILES)
    splits, *tie_splits = split_points(
        rows, [order, ties] if ties else [order], num_buckets
    )
    rows = with_range_bucket(rows, order, splits, "_range")
    bounds = F.from_json(F.lit(json.dumps(splits)), "array<double>")
    lower = F.get(bounds, F.col("_range") - 1)
    upper = F.get(bounds, F.col("_range"))
    value = F.col(order).cast("double")

    # Each bucket reserves its first slots for ties at its lower bound. If more blocks are needed
    # than there are quantiles, the rest of the bucket is split into equal-width sub-buckets.
    tie_slots = num_buckets + 2
    num_sub_buckets = math.ceil(target_blocks / num_buckets)
    slot = F.lit(tie_slots)
    if num_sub_buckets > 1:
        slot += F.zeroifnull(
            F.width_bucket(value, lower, upper, F.lit(num_sub_buckets))
        )
    if ties:
        rows = with_range_bucket(rows, ties, *tie_splits, "_tie_range")
        is_tie = (value == lower) & (F.abs(value) < _EXACT_AS_DOUBLE)
        slot = F.when(is_tie, F.col("_tie_range")).otherwise(slot)
    block_id = F.col("_range") * (tie_slots + num_sub_buckets + 2) + slot
    return rows.withColumn(BLOCK, block_id).drop("_range", "_tie_range")


def sorted_blocks(
    rows: DataFrame, *order: str, block_rows: int = SORTED_BLOCK_ROWS
) -> DataFrame:
    """Assign blocks of at most ``block_rows`` rows along any columns, using a sort and checkpoint.

    Sorting by the key first means that mostly just hot keys are split, which suits Python tasks.
    Spark resamples the range bounds on each evaluation, so the result must be checkpointed.
    """
    block_id = F.call_function(
        "div", F.monotonically_increasing_id(), F.lit(block_rows)
    )
    return checkpoint_dataframe(rows.orderBy(*order).withColumn(BLOCK, block_id))


def split_points(
    rows: DataFrame, columns: list[str], num_buckets: int
) -> list[list[float]]:
    """Return each numeric column's distinct splits for ``num_buckets`` similarly sized buckets."""
    probabilities = [step / num_buckets for step in range(num_buckets + 1)]
    # Build one quantile sketch per core rather than per file to keep the final merge cheap.
    values = rows.select(*columns).coalesce(
        rows.sparkSession.sparkContext.defaultParallelism
    )
    quantiles = values.approxQuantile(columns, probabilities, 0.25 / num_buckets)
    return [sorted(set(splits)) or [0.0] for splits in quantiles]


def with_range_bucket(
    rows: DataFrame, source: str, splits: list[float], name: str
) -> DataFrame:
    """Add bucket index column ``name``: the number of ``splits`` at or below ``source``."""
    bucketizer = Bucketizer(
        splits=[-INFINITY, *splits, INFINITY], inputCol=source, outputCol=name
    )
    return bucketizer.transform(rows).withColumn(name, F.col(name).cast("long"))
