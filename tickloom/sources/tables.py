"""Idempotent, write-once Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.sources.files import Folder


def write_once(
    df: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    **options: object,
) -> None:
    """Atomically write ``df`` to ``<folder>/<name>``, unless the table already exists.

    A job that writes all its outputs this way is safe to rerun after a failure.
    """
    parent = Folder(df.sparkSession, folder)
    if not parent.has(name):
        with parent.publishing(name) as staging_path:
            writer = rebalance_and_sort(df, partition_by, sort_by).write.format(
                "parquet"
            )
            writer.partitionBy(*partition_by).save(staging_path, **options)


def write_once_and_read(
    df: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Write the table with :func:`write_once` and read it back from storage."""
    write_once(df, folder, name, partition_by, sort_by)
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def rebalance_and_sort(
    df: DataFrame, partition_by: Sequence[str], sort_by: Sequence[str]
) -> DataFrame:
    """Rebalance and sort to produce few, evenly sized files with row group skipping on ``sort_by``.

    Unlike a repartition, a rebalance splits a skewed partition across multiple tasks.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    return df.sortWithinPartitions(*partition_by, *sort_by) if sort_by else df
