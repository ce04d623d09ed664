"""Exponential moving averages (EMAs) over a key's full history.

An EMA is linear in its initial value: a block of ``n`` rows maps an initial value ``s`` to
``(1 - weight) ** n * s`` plus the block's EMA starting from zero. This decay factor and offset
are all that :mod:`tickloom.operators.recurrences` needs to process the blocks in parallel.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.blocks import BLOCK
from tickloom.operators.recurrences import State, run_recurrence
from tickloom.schemas import DOUBLE, build_schema


class ExponentialAverage(NamedTuple):
    """An EMA of the ``source`` column with smoothing factor ``weight``."""

    source: str
    weight: float


@dataclass(frozen=True)
class Smoothing:
    """A recurrence for a set of EMAs, seeded with the first value, or zero if ``from_zero``."""

    averages: Mapping[str, ExponentialAverage]
    from_zero: bool = False
    carried: Sequence[str] = ()

    def summarise(self, block: pa.Table) -> ArrayLike:
        offsets = self.paths(block, [0.0] * len(self.averages))[:, -1]
        decays = [
            (1 - average.weight) ** len(block) for average in self.averages.values()
        ]
        return [self._starts(block), decays, offsets]

    def advance(self, state: State, summary: np.ndarray) -> State:
        initial_values, decays, offsets = summary
        return list(decays * (initial_values if state is None else state) + offsets)

    def finish(self, block: pa.Table, state: State) -> Mapping[str, ArrayLike]:
        smoothed = dict(zip(self.averages, self.paths(block, state)[:, 1:]))
        return {name: block[name] for name in self.carried} | smoothed

    def paths(self, block: pa.Table, state: State) -> np.ndarray:
        """Return one row per EMA: its initial value, followed by its value after each input row.

        Uses a prefix scan in which each iteration doubles the number of inputs accumulated.
        """
        weights = np.array([[average.weight] for average in self.averages.values()])
        values = np.array(
            [block[average.source].to_numpy() for average in self.averages.values()]
        )
        emas = np.column_stack(
            [self._starts(block) if state is None else state, weights * values]
        )
        stride = 1
        while stride <= len(block):
            emas[:, stride:] += (1 - weights) ** stride * emas[:, :-stride]
            stride *= 2
        return emas

    def _starts(self, block: pa.Table) -> list[float]:
        source_cols = (average.source for average in self.averages.values())
        return [
            0.0 if self.from_zero else block[source][0].as_py()
            for source in source_cols
        ]


def exponential_averages(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    carried: Sequence[str] = (),
    **averages: ExponentialAverage,
) -> DataFrame:
    """Compute EMAs per row, passing through ``keys``, ``time`` and numeric ``carried`` columns.

    ``rows`` must have a ``block`` column. Each EMA is seeded with the key's first value.
    """
    passthrough_cols = [time, *carried]
    source_cols = sorted({average.source for average in averages.values()})
    series = rows.select(
        *keys, BLOCK, F.unix_micros(time).alias(time), *carried, *source_cols
    )
    output_schema = build_schema(
        series.select(*passthrough_cols).schema, **dict.fromkeys(averages, DOUBLE)
    )
    smoothed = run_recurrence(
        series,
        keys,
        [time],
        Smoothing(averages, carried=passthrough_cols),
        output_schema,
    )
    return smoothed.withColumn(time, F.timestamp_micros(time)).drop(BLOCK)
