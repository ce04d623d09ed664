"""Skew-resistant window functions over the full history of a key.

``Window.partitionBy(key)`` sends all rows of a hot key to a single task. Here the window is
partitioned by key and block (see :mod:`tickloom.operators.blocks`), and cross-block state is
joined from a table with one summary row per block::

    scan(time_blocks(candles, "window_start"), ["symbol"], ["window_start"],
         peak=running_max("close"), close_before=previous_non_null("close"))
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.numbers import column, floor_div
from tickloom.operators.blocks import BLOCK

TRAILING_BLOCK_ROWS = 4096

WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]


@dataclass(frozen=True)
class Scan:
    """A window function evaluated in three phases.

    ``summary`` aggregates a block, given its sort key. ``carry`` combines the summaries
    that a block depends on, given a window over the key's blocks. ``finish`` merges the
    carried value with a window over the block's own rows.
    """

    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


def running_sum(value: Column | str) -> Scan:
    """Compute the cumulative sum through the current row, treating nulls as zero."""
    return _running_scan(
        F.sum, column(value), lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
    )


def running_count(condition: Column | None = None) -> Scan:
    """Compute a running count of rows matching ``condition``, or a 1-based row number if None."""
    return running_sum(F.lit(1) if condition is None else condition.cast("int"))


def running_max(value: Column | str) -> Scan:
    """Compute the cumulative maximum through the current row."""
    return _running_scan(F.max, column(value), F.greatest)


def running_min(value: Column | str) -> Scan:
    """Compute the cumulative minimum through the current row."""
    return _running_scan(F.min, column(value), F.least)


def last_non_null(value: Column | str) -> Scan:
    """Get the last non-null value at or before the current row (forward fill)."""
    return _last_non_null_scan(column(value), _cumulative_frame)


def previous_non_null(value: Column | str) -> Scan:
    """Get the last non-null value before the current row."""
    return _last_non_null_scan(column(value), _preceding_frame)


def next_value(value: Column | str) -> Scan:
    """Get the next row's value, which must not be null; wrap nullable values in a struct."""
    return Scan(
        summary=lambda order: F.min_by(value, order),
        carry=lambda first_value, blocks: F.lead(first_value).over(blocks),
        finish=lambda carried, rows: F.coalesce(F.lead(value).over(rows), carried),
    )


def overall_sum(value: Column | str) -> Scan:
    """Compute the sum over all rows of the key."""
    return Scan(
        summary=lambda _: F.sum(value),
        carry=lambda block_sum, blocks: F.sum(block_sum).over(
            blocks.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
        finish=lambda carried, _: carried,
    )


def scan(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add one column per scan, evaluated over each key's rows sorted by ``order``.

    ``rows`` must have a ``block`` column and non-null keys. It is shuffled once and stays
    partitioned by key and block for downstream operations. Only the block summaries of a key
    (or of the whole table, if there are no keys) are processed in a single task.
    """
    # A nullable block column would add a null filter to one side of the join below, preventing
    # Spark from reusing the shuffles upstream of ``rows`` across both sides.
    rows = rows.withColumn(BLOCK, F.coalesce(BLOCK, F.lit(0)))
    block_keys = [*keys, BLOCK]
    sort_key = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    cross_block_window = Window.partitionBy(*keys).orderBy(BLOCK)
    block_window = Window.partitionBy(*block_keys).orderBy(*order)
    carry_cols = {name: f"_carried_{name}" for name in scans}

    summaries = rows.groupBy(*block_keys).agg(
        *(
            spec.summary(sort_key).alias(carry_cols[name])
            for name, spec in scans.items()
        )
    )
    carried_values = summaries.withColumns(
        {
            carry_cols[name]: spec.carry(F.col(carry_cols[name]), cross_block_window)
            for name, spec in scans.items()
        }
    )
    output_cols = {
        name: spec.finish(F.col(carry_cols[name]), block_window)
        for name, spec in scans.items()
    }
    # The window already requires this partitioning, so the join does not reshuffle ``rows``.
    joined = rows.join(carried_values.hint("shuffle_hash"), block_keys)
    return joined.withColumns(output_cols).drop(*carry_cols.values())


def with_trailing_windows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lookback_rows: int,
    columns: WindowColumns | Sequence[WindowColumns],
    block_rows: int = TRAILING_BLOCK_ROWS,
) -> DataFrame:
    """Add ``position`` and window ``columns`` that use at most ``lookback_rows`` preceding rows.

    ``rows`` must have a ``block`` column. Rows are numbered and split into blocks of
    ``block_rows``, each padded with a copy of the preceding ``lookback_rows`` rows. ``columns``
    may be a sequence of dependent steps; ``lookback_rows`` must then cover their total lookback.
    """
    position = F.col("position")
    primary_block = floor_div(position, block_rows)
    target_blocks = F.sequence(
        primary_block, floor_div(position + lookback_rows, block_rows)
    )
    window = Window.partitionBy(*keys, BLOCK).orderBy(position)
    rows = scan(rows, keys, order, position=running_count()).withColumn(
        BLOCK, F.explode(target_blocks)
    )
    for build_columns in [columns] if callable(columns) else columns:
        rows = rows.withColumns(dict(build_columns(window)))
    return rows.where(F.col(BLOCK) == primary_block).drop(BLOCK)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _running_scan(
    aggregate: Callable[[Column], Column],
    value: Column,
    merge: Callable[[Column, Column], Column],
) -> Scan:
    return Scan(
        summary=lambda _: aggregate(value),
        carry=lambda summary, blocks: aggregate(summary).over(_preceding_frame(blocks)),
        finish=lambda carried, rows: merge(
            carried, aggregate(value).over(_cumulative_frame(rows))
        ),
    )


def _last_non_null_scan(
    value: Column, frame: Callable[[WindowSpec], WindowSpec]
) -> Scan:
    return Scan(
        summary=lambda order: F.max_by(value, F.when(value.isNotNull(), order)),
        carry=lambda last_value, blocks: F.last(last_value, ignorenulls=True).over(
            _preceding_frame(blocks)
        ),
        finish=lambda carried, rows: F.coalesce(
            F.last(value, ignorenulls=True).over(frame(rows)), carried
        ),
    )
