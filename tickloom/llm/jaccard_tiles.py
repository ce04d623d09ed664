"""Distributes the T-occurrence search of a Jaccard join across tiles of bounded size.

Nodes are partitioned into *blocks* that co-locate likely matches. Each block is an inverted index
that other nodes probe. A *tile* pairs a block with one salted bucket (``lane``) of its probes, so
that no single task processes an entire group of near duplicates.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import batched, chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.divide_skip import InvertedIndex
from tickloom.session import materialize_as_parquet

_MAX_BATCH_ROWS = 2**14


def assign_blocks(prefixes: DataFrame, block_shingles: int) -> DataFrame:
    """Split each anchor's nodes into blocks (``home``) of about ``block_shingles`` shingles.

    Block keys sort by their anchor's total shingle count, so smaller anchors probe larger ones.
    Each block is its own ``party``: a set of nodes that need no cross-block probes between them.
    """
    anchor_weights = materialize_as_parquet(
        prefixes.groupBy("anchor").agg(F.sum("n_shingles").alias("weight"))
    )
    block_key = _block_key(F.col("anchor"), block_shingles, is_group=False)
    return prefixes.join(anchor_weights, "anchor").withColumns(
        {"home": block_key, "party": block_key}
    )


def reassign_blocks_by_group(homes: DataFrame, block_shingles: int) -> DataFrame:
    """Move each known group larger than a block into dedicated blocks that share one ``party``.

    Groups are identified by ``root``. Other nodes keep their blocks, limiting ``party`` cardinality.
    Group blocks sort last, so a large group is never shuffled to probe the outliers around it.
    """
    group_weights = homes.groupBy("root").agg(F.sum("n_shingles").alias("weight"))
    large_groups = materialize_as_parquet(
        group_weights.where(F.col("weight") > block_shingles)
    )
    group_block = _block_key(F.col("root"), block_shingles, is_group=True)
    unchanged_block = F.when(F.col("weight").isNull(), F.col("home"))
    return (
        homes.drop("weight")
        .join(large_groups, "root", "left")
        .withColumn(
            "party", unchanged_block.otherwise(group_block.withField("part", F.lit(0)))
        )
        .withColumn("home", unchanged_block.otherwise(group_block))
    )


def plan_all_probes(homes: DataFrame, ratio: Fraction) -> DataFrame:
    """Return each ``block`` a node must probe to cover every cross-``party`` candidate pair once.

    A block is a candidate for a ``party`` if its own ``party`` sorts later and they share a prefix
    shingle. Only nodes that meet the prefix overlap bound for that block probe it.
    """
    postings = homes.select(
        "party", "home", "n_shingles", F.explode("prefix").alias("shingle")
    )
    block_postings = (
        postings.toDF("host", "block", "n_shingles", "shingle")
        .groupBy("host", "block", "shingle")
        .agg(
            F.min("n_shingles").alias("smallest"), F.max("n_shingles").alias("largest")
        )
    )
    candidate_blocks = materialize_as_parquet(
        postings.select("party", "shingle")
        .distinct()
        .join(block_postings, "shingle")
        .where("party < host")
        .groupBy("party", "block")
        .agg(
            F.collect_list("shingle").alias("common"),
            F.min("smallest").alias("smallest"),
            F.max("largest").alias("largest"),
        )
    )
    return homes.join(candidate_blocks, "party").where(_meets_overlap_bound(ratio))


def plan_representative_probes(homes: DataFrame) -> DataFrame:
    """Return a small set of probes likely to connect the blocks of a near-duplicate group.

    Each block's representative (its highest-``typicality`` node) probes the last block containing
    each of its prefix shingles. The highest-``typicality`` node for each of those shingles also
    probes the representative's block, since many near duplicates match only their original.
    """
    probe_node = F.struct("typicality", "node", "n_shingles", "home").alias("guest")
    shingle_targets = (
        homes.select("home", probe_node, F.explode("prefix").alias("shingle"))
        .groupBy("shingle")
        .agg(F.max("home").alias("block"), F.max("guest").alias("guest"))
    )
    representative = F.max(
        F.struct("typicality", "node", "n_shingles", "prefix")
    ).alias("envoy")
    outbound_probe = F.struct("node", "n_shingles", "home", "block")
    inbound_probe = F.struct(
        "guest.node", "guest.n_shingles", "guest.home", F.col("home").alias("block")
    )
    return (
        homes.groupBy("home")
        .agg(representative)
        .select("home", "envoy.*", F.explode("envoy.prefix").alias("shingle"))
        .join(shingle_targets, "shingle")
        .select(F.inline(F.array(outbound_probe, inbound_probe)))
        .where("home != block")
        .select("node", "n_shingles", "block")
        .distinct()
    )


def search_tiles(
    sets: DataFrame,
    homes: DataFrame,
    visits: DataFrame,
    ratio: Fraction,
    block_shingles: int,
    within_blocks: bool = True,
) -> DataFrame:
    """Run the probes in ``visits`` and, if ``within_blocks``, also compare nodes within each block.

    Each output row has a ``node``, a connected node (``joined_to``) and a partial link count
    (``links``). The rows yield the same connected components as all links would, but are far fewer.
    """
    visits = materialize_as_parquet(visits.select("node", "n_shingles", "block"))
    num_salts = F.ceil(F.sum("n_shingles") / block_shingles)
    salt_counts = materialize_as_parquet(
        visits.groupBy("block").agg(num_salts.alias("lanes"))
    )
    probe_entries = visits.join(salt_counts, "block").select(
        "block", _hash_salt(F.col("lanes"), "lane"), F.lit(False), F.lit(True), "node"
    )
    indexed_entries = (
        homes.select("node", F.col("home").alias("block"))
        .join(salt_counts, "block", "left" if within_blocks else "inner")
        .withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.zeroifnull(F.col("lanes") - 1)))
        )
        .select(
            "block", "lane", F.lit(True), (F.col("lane") == 0) & within_blocks, "node"
        )
    )
    num_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        indexed_entries.union(probe_entries)
        .toDF("block", "lane", "is_indexed", "is_query", "node")
        .join(sets, "node")
        .select(*_TileEntry._fields)
        .repartition(num_partitions, "block", "lane")
        .sortWithinPartitions("block", "lane", F.desc("is_indexed"), "node")
        .mapInArrow(
            partial(_search_partition, ratio), "node long, joined_to long, links long"
        )
    )


def _meets_overlap_bound(ratio: Fraction) -> Column:
    """Check whether a node has enough ``common`` shingles to match a set sized ``smallest`` to ``largest``.

    At threshold ``t``, matching sets of sizes ``a <= b`` share at least ``t * (a + b) / (1 + t)``
    shingles, of which fewer than ``t * b`` come after the prefix that ends first. Their prefix
    overlap therefore exceeds ``t * (a - t * b) / (1 + t)``, which is smallest at a range endpoint.
    """
    numerator = ratio.numerator
    denominator = ratio.denominator
    size, min_size, max_size = map(F.col, ("n_shingles", "smallest", "largest"))
    scaled_margin = F.least(
        min_size * denominator - size * numerator,
        size * denominator - max_size * numerator,
    )
    margin = F.greatest(
        F.call_function("div", scaled_margin, F.lit(denominator)), F.lit(0)
    )
    overlap = F.size(F.array_intersect("common", "prefix")).cast("long")
    passes_size_filter = (max_size * denominator >= size * numerator) & (
        size * denominator >= min_size * numerator
    )
    return passes_size_filter & (
        overlap * (numerator + denominator) > margin * numerator
    )


def _block_key(anchor: Column, block_shingles: int, is_group: bool) -> Column:
    salt = _hash_salt(F.ceil(F.col("weight") / block_shingles), "part")
    return F.struct(
        F.lit(is_group).alias("is_group"), "weight", anchor.alias("anchor"), salt
    )


def _hash_salt(num_salts: Column, name: str) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(name)), num_salts).alias(name)


class _TileEntry(NamedTuple):
    block: dict
    lane: int
    is_indexed: bool
    is_query: bool
    node: int
    copies: int
    shingles: np.ndarray


def _search_partition(
    ratio: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_entries(batch: pa.RecordBatch) -> Iterator[_TileEntry]:
        sets = (shingles.values.to_numpy() for shingles in batch["shingles"])
        return map(
            _TileEntry, *(column.to_pylist() for column in batch.columns[:-1]), sets
        )

    tiles = groupby(
        chain.from_iterable(map(iter_entries, batches)), lambda entry: entry[:2]
    )
    links = chain.from_iterable(_search_tile(ratio, list(tile)) for _, tile in tiles)
    for rows in batched(links, _MAX_BATCH_ROWS):
        yield pa.record_batch(
            list(np.array(rows, np.int64).T), ["node", "joined_to", "links"]
        )


def _search_tile(
    ratio: Fraction, entries: list[_TileEntry]
) -> Iterator[tuple[int, int, int]]:
    """Search one tile. Indexed entries must come first, and each is compared only with earlier ones."""
    indexed_entries = [entry for entry in entries if entry.is_indexed]
    index = InvertedIndex([entry.shingles for entry in indexed_entries])
    nodes = np.array([entry.node for entry in indexed_entries])
    copies = np.array([entry.copies for entry in indexed_entries])
    link_counts = np.zeros_like(copies)
    component_labels = np.arange(len(indexed_entries))
    min_size = int(index.sizes.min())
    overlap_factor = ratio / (1 + ratio)

    for position, query in enumerate(entries):
        if not query.is_query:
            continue
        query_size = len(query.shingles)
        min_overlap = math.ceil(
            max(query_size * ratio, (query_size + min_size) * overlap_factor)
        )
        candidates, overlaps = index.search(
            query.shingles, min_overlap, min(position, len(indexed_entries))
        )
        union_sizes = query_size + index.sizes[candidates] - overlaps
        matches = candidates[
            overlaps * ratio.denominator >= union_sizes * ratio.numerator
        ]
        if len(matches):
            link_counts[matches] += query.copies
            matched_labels = component_labels[matches]
            min_label = matched_labels.min()
            if min_label < matched_labels.max():
                component_labels[np.isin(component_labels, matched_labels)] = min_label
            if query.is_indexed:
                component_labels[position] = min_label
            yield query.node, nodes[min_label], copies[matches].sum()
    linked_indices = np.flatnonzero(link_counts)
    yield from zip(
        nodes[linked_indices],
        nodes[component_labels[linked_indices]],
        link_counts[linked_indices],
    )
