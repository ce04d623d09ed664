"""Counts each set's singleton shingles: those that appear in no other set.

Nearly all shingles in a corpus are distinct, so with one row per shingle, map-side aggregation
would not shrink the shuffle by shingle or the subsequent shuffle by owner. Both shuffles use packed
binary rows instead: one row per bucket for each chunk of work.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.words import mix_hash64, run_start_mask

CHUNK_SHINGLES = 2**20

_OWNERS_PER_BUCKET = 2**12
_MULTIPLE_OWNERS = -1


def count_singleton_shingles(
    sets: DataFrame,
    owner_col: str,
    shingles_col: str,
    estimated_size: Column,
    chunk: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Count the shingles unique to each owner as ``n_lone``, omitting owners that have none.

    ``owner_col`` must hold unique non-negative integers. ``estimated_size`` approximates a row's
    shingle count so that a task holds about ``chunk`` shingles at a time; neither affects the result.
    """
    estimated_total = sets.agg(F.sum(estimated_size)).first()[0] or 0
    num_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    assign_buckets = partial(
        _bucket_by_shingle,
        max(num_partitions, math.ceil(estimated_total / chunk)),
        chunk,
    )
    return (
        sets.select(owner_col, shingles_col)
        .mapInArrow(assign_buckets, "bucket long, shingles binary, holders binary")
        .groupBy("bucket")
        .applyInArrow(
            _bucket_counts_by_owner, "bucket long, holders binary, counts binary"
        )
        .groupBy("bucket")
        .applyInArrow(_sum_owner_counts, "holder long, n_lone long")
        .withColumnRenamed("holder", owner_col)
    )


def _bucket_by_shingle(
    buckets: int, chunk: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bucket shingles by hash, deduplicating each chunk so that frequent shingles cause no skew."""
    for batch in batches:
        owner_ids, sets = batch.columns
        hashes = sets.flatten().to_numpy().view(np.uint64)
        owners = np.repeat(owner_ids.to_numpy(), sets.value_lengths().to_numpy())
        for start in range(0, len(hashes), chunk):
            chunk_slice = slice(start, start + chunk)
            # Rehash so that hashes from a narrow range are distributed evenly across buckets.
            shingles, resolved_owners = _resolve_shingle_owners(
                mix_hash64(hashes[chunk_slice]), owners[chunk_slice]
            )
            yield _pack_buckets(
                ((shingles >> 32) * buckets) >> 32,
                shingles=shingles,
                holders=resolved_owners,
            )


def _bucket_counts_by_owner(parcels: pa.Table) -> pa.Table:
    _, owners = _resolve_shingle_owners(
        _unpack_int64(parcels["shingles"]), _unpack_int64(parcels["holders"])
    )
    owners, counts = np.unique(owners[owners != _MULTIPLE_OWNERS], return_counts=True)
    return pa.table(
        _pack_buckets(owners // _OWNERS_PER_BUCKET, holders=owners, counts=counts)
    )


def _sum_owner_counts(parcels: pa.Table) -> pa.Table:
    base_owner_id = parcels["bucket"][0].as_py() * _OWNERS_PER_BUCKET
    totals = np.bincount(
        _unpack_int64(parcels["holders"]) - base_owner_id,
        _unpack_int64(parcels["counts"]),
    )
    offsets = np.flatnonzero(totals)
    return pa.table(
        {"holder": base_owner_id + offsets, "n_lone": totals[offsets].astype(np.int64)}
    )


def _resolve_shingle_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles, each with its sole owner or ``_MULTIPLE_OWNERS``."""
    order = np.argsort(shingles)
    run_starts = np.flatnonzero(run_start_mask(shingles[order]))
    first_indices = order[run_starts]
    is_singleton = np.diff(run_starts, append=len(order)) == 1
    return shingles[first_indices], np.where(
        is_singleton, owners[first_indices], _MULTIPLE_OWNERS
    )


def _pack_buckets(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack each run of equal ``buckets`` into one row, encoding each column's 64-bit values as binary."""
    run_starts = np.flatnonzero(run_start_mask(buckets))
    offsets = pa.py_buffer((8 * np.append(run_starts, len(buckets))).astype(np.int32))
    packed = {
        name: pa.Array.from_buffers(
            pa.binary(), len(run_starts), [None, offsets, pa.py_buffer(values)]
        )
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": buckets[run_starts].astype(np.int64), **packed})


def _unpack_int64(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64)
