"""Block-parallel evaluation of recurrences, where each row depends on the previous one.

Each block is first reduced to a small summary of how it transforms any initial state. A
sequential scan over the summaries, one row per block, then computes each block's actual initial
state. Finally, the blocks compute their output rows independently, with no approximation.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

from tickloom.operators.blocks import BLOCK
from tickloom.schemas import DOUBLE, build_schema

# State propagated from a key's preceding blocks; None for its first block.
State = Sequence[float] | None


class Recurrence(Protocol):
    """The three phases of a recurrence. Input blocks are sorted and never empty."""

    def summarise(self, block: pa.Table) -> ArrayLike:
        """Return a small matrix describing the block's state transition for :meth:`advance`."""

    def advance(self, state: State, summary: np.ndarray) -> State:
        """Return a block's final state, given its initial state and summary."""

    def finish(self, block: pa.Table, state: State) -> Mapping[str, ArrayLike]:
        """Return the block's output columns, given its initial state."""


def run_recurrence(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    recurrence: Recurrence,
    output_schema: StructType,
) -> DataFrame:
    """Evaluate ``recurrence`` over each key's rows, sorted by ``order``.

    Returns ``keys``, ``block`` and the columns of ``output_schema``. ``df`` must have a
    ``block`` column. Both passes over the input reuse the same shuffle.
    """
    block_key_schema = df.select(*keys, BLOCK).schema
    block_keys = block_key_schema.names
    sort_keys = [(name, "ascending") for name in order]

    def summarise_block(block: pa.Table) -> pa.Table:
        summary = np.asarray(
            recurrence.summarise(block.sort_by(sort_keys)), dtype=float
        )
        return block.select(block_keys)[:1].append_column(
            "summary", pa.array([list(summary)])
        )

    def propagate_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, state = None, None
        for batch in batches:
            states = []
            for key, summary in zip(batch.select(keys).to_pylist(), batch["summary"]):
                states.append(state if key == current_key else None)
                current_key = key
                state = recurrence.advance(states[-1], np.array(summary.as_py()))
            state_array = pa.array(states, pa.list_(pa.float64()))
            yield batch.select(block_keys).append_column("state", state_array)

    def finish_block(block: pa.Table, state_row: pa.Table) -> pa.Table:
        result = pa.table(
            recurrence.finish(block.sort_by(sort_keys), state_row["state"][0].as_py())
        )
        repeated_keys = state_row.select(block_keys).take(
            np.zeros(len(result), dtype=int)
        )
        return pa.table(
            repeated_keys.columns + result.columns, block_keys + result.column_names
        )

    blocks = df.groupBy(*block_keys)
    initial_states = (
        blocks.applyInArrow(
            summarise_block,
            build_schema(block_key_schema, summary=ArrayType(ArrayType(DOUBLE))),
        )
        .repartition(*keys)
        .sortWithinPartitions(*block_keys)
        .mapInArrow(
            propagate_states, build_schema(block_key_schema, state=ArrayType(DOUBLE))
        )
    )
    return blocks.cogroup(initial_states.groupBy(*block_keys)).applyInArrow(
        finish_block, build_schema(block_key_schema, output_schema)
    )


def find_chain_roots(parents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index's root and its distance from that root, using pointer jumping.

    A root is an index that is its own parent. Each iteration doubles the stride.
    """
    distances = (parents != np.arange(len(parents))).astype(np.int64)
    while distances[parents].any():
        distances = distances + distances[parents]
        parents = parents[parents]
    return parents, distances
