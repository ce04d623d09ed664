"""Top-N rows and exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.blocks import BLOCK
from tickloom.operators.scans import overall_sum, running_sum, scan
from tickloom.session import checkpoint_dataframe


def top_n_per_group(
    df: DataFrame, keys: Sequence[Column | str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit on both sides of the shuffle, so a large group shuffles only
    ``n`` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).where(F.col("place") <= n)


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute each group's ``size`` and exact percentiles using the nearest-rank method.

    ``df`` must have a ``block`` column based on ranges of ``value_col``. The input is read once,
    equal values are pre-aggregated before the shuffle, and groups are sorted block by block.
    """
    value_counts = checkpoint_dataframe(df.groupBy(*keys, BLOCK, value_col).count())
    ranked = scan(
        value_counts,
        keys,
        [value_col],
        rank=running_sum("count"),
        size=overall_sum("count"),
    )
    return ranked.groupBy(*keys).agg(
        F.max("size").alias("size"),
        *(
            F.min(
                F.when(
                    F.col("rank") * 100 >= F.col("size") * percentile, F.col(value_col)
                )
            ).alias(name)
            for name, percentile in percentiles.items()
        ),
    )
