"""An exact Jaccard self-join on word shingles, using T-occurrence search.

A document with ``n`` shingles shares at least ``T = ceil(threshold * n)`` with any match. The
join uses this bound to prune candidates in stages, none of which introduces false negatives:

1. Deduplicate documents with identical shingle sets into a single *node*.
2. Prune nodes with more than ``n - T`` singleton shingles (found in no other set) in a fixed slice
   of the hash space. Repeat the filter among the remaining nodes, using their full sets.
3. Sort each node's shingles by ascending frequency. Matches share one of their first ``n - T + 1``.
4. Partition nodes into blocks of bounded size, co-locating likely matches. Each block is an
   inverted index, and a node probes a block only if their prefix overlap is large enough for a
   match within that block's range of set sizes.
5. Run the queries with DivideSkip. Links (matching pairs) are counted within each task, which
   emits only enough of them to span the connected components.

Aggregates are materialized before being joined back, since only then can Spark split a skewed key.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.corpus import document_join_key, to_utf8_bytes
from tickloom.llm.jaccard_tiles import (
    plan_all_probes,
    plan_representative_probes,
    assign_blocks,
    reassign_blocks_by_group,
    search_tiles,
)
from tickloom.llm.lone_shingles import count_singleton_shingles
from tickloom.llm.shingles import shingle_sets
from tickloom.llm.words import list_array, counts_to_offsets
from tickloom.operators.components import connected_components
from tickloom.session import configured, materialize_as_parquet

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BLOCK_SHINGLES = 2**17
# Size of the hash slice in step 2, as a multiple of a node's maximum fraction of singleton shingles.
SCREEN_MARGIN = 1.5

# Every step materializes its output, after which its shuffle files can be cleaned up.
_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def jaccard_groups(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row of ``docs``.

    Two rows are linked if the Jaccard similarity of their ``width``-word shingle sets is at least
    ``threshold``; see :func:`shingle_sets`. Shingles are compared by 64-bit hash. Each connected
    component is labelled with its minimum id, which is null only if all its ids are null. Texts
    that are null or have no words are never linked. Duplicate rows are preserved and linked to
    each other. Other columns are ignored, and empty input produces empty output.
    ``block_shingles`` bounds per-task memory and does not affect the result.
    """
    members = _assign_groups(docs, width, threshold, block_shingles, count_links=True)
    return members.select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep the row with the minimum id in each :func:`jaccard_groups` group, with all its columns.

    Links are not counted, so even very large near-duplicate groups avoid all-pairs comparison.
    """
    members = _assign_groups(docs, width, threshold, block_shingles, count_links=False)
    canonical_keys = members.where(F.col("key") == F.col("first.key")).select("key")
    keyed_rows = docs.select(
        document_join_key().alias("key"), F.struct("*").alias("row")
    )
    canonical_rows = keyed_rows.join(
        canonical_keys.hint("shuffle_hash"), "key", "left_semi"
    )
    return canonical_rows.dropDuplicates(["key"]).select("row.*")


def _assign_groups(
    docs: DataFrame,
    width: int,
    threshold: float,
    block_shingles: int,
    count_links: bool,
) -> DataFrame:
    """Return each row's ``key``, ``doc_id``, ``n_shingles`` and its group's canonical row, ``first``.

    ``n_links`` is complete only when ``count_links`` is true.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must be in (0, 1]"
        )
    ratio = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(
        document_join_key().alias("key"), "doc_id", to_utf8_bytes().alias("text")
    )
    sample_fraction = SCREEN_MARGIN * (1 - threshold)

    with configured(docs.sparkSession, _FREE_SHUFFLES):
        profiles = materialize_as_parquet(
            _build_shingle_profiles(texts, width, sample_fraction)
        )
        nodes = materialize_as_parquet(
            _deduplicate_sets(
                profiles,
                count_singleton_shingles(
                    profiles, "row", "slice", F.col("n_shingles") * sample_fraction
                ),
            )
        )
        candidates = nodes.where(
            F.col("n_lone") <= _max_unmatched_shingles(ratio)
        ).where(F.col("n_shingles") > 0)
        sets = materialize_as_parquet(_with_shingles(candidates, texts, width))
        sets = materialize_as_parquet(_prune_by_singleton_count(sets, ratio))
        prefixes = materialize_as_parquet(_build_prefixes(sets, ratio))
        find_links = _find_all_links if count_links else _find_spanning_links
        links = find_links(sets, prefixes, ratio, block_shingles)

    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    grouped = _with_roots(nodes, links)
    canonical_rows = materialize_as_parquet(
        grouped.groupBy("root").agg(F.min("first").alias("first"))
    )
    duplicate_count = F.when(F.col("n_shingles") > 0, F.col("copies") - 1).otherwise(0)
    groups_by_digest = (
        grouped.drop("first")
        .join(canonical_rows, "root")
        .join(link_counts, "node", "left")
        .select(
            "digest",
            "first",
            (F.zeroifnull("links") + duplicate_count).alias("n_links"),
        )
    )
    return profiles.select("key", "doc_id", "n_shingles", "digest").join(
        groups_by_digest, "digest"
    )


def _find_all_links(
    sets: DataFrame, prefixes: DataFrame, ratio: Fraction, size: int
) -> DataFrame:
    assignments = materialize_as_parquet(assign_blocks(prefixes, size))
    return materialize_as_parquet(
        search_tiles(
            sets, assignments, plan_all_probes(assignments, ratio), ratio, size
        )
    )


def _find_spanning_links(
    sets: DataFrame, prefixes: DataFrame, ratio: Fraction, size: int
) -> DataFrame:
    """Find enough links to form the exact groups, in time linear in the size of a dense group.

    The first pass uses within-block search and representative probes to find most of each group.
    The second covers the remaining pairs, skipping those already in the same large group.
    """
    assignments = materialize_as_parquet(assign_blocks(prefixes, size))
    initial_links = materialize_as_parquet(
        search_tiles(
            sets, assignments, plan_representative_probes(assignments), ratio, size
        )
    )
    assignments = materialize_as_parquet(
        reassign_blocks_by_group(_with_roots(assignments, initial_links), size)
    )
    probes = plan_all_probes(assignments, ratio)
    return initial_links.union(
        materialize_as_parquet(
            search_tiles(sets, assignments, probes, ratio, size, within_blocks=False)
        )
    )


def _with_roots(nodes: DataFrame, links: DataFrame) -> DataFrame:
    roots = connected_components(links.select("node", "joined_to"))
    return nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _max_unmatched_shingles(ratio: Fraction) -> Column:
    """Return ``n - T``, the maximum number of a node's shingles that a match can be missing."""
    scaled = F.col("n_shingles") * (ratio.denominator - ratio.numerator)
    return F.call_function("div", scaled, F.lit(ratio.denominator))


def _build_shingle_profiles(texts: DataFrame, width: int, share: float) -> DataFrame:
    """Compute each row's id, set size, set digest and shingles in the lowest ``share`` of the hash space."""
    hash_cutoff = min(int(share * 2**64) - 2**63, 2**63 - 1)

    @F.arrow_udf("n_shingles long, digest binary, slice array<long>")
    def compute_profiles(column: pa.Array) -> pa.Array:
        sizes, digests, slices = [], [], []
        for shingles in shingle_sets(column, width):
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles))
            slices.append(shingles[: shingles.searchsorted(hash_cutoff)].copy())
        fields = [
            pa.array(sizes, pa.int64()),
            pa.array(digests, pa.binary()),
            _to_list_array(slices),
        ]
        return pa.StructArray.from_arrays(fields, ["n_shingles", "digest", "slice"])

    profiles = texts.select("key", "doc_id", compute_profiles("text").alias("set"))
    is_empty = F.col("set.n_shingles") == 0
    return profiles.select(
        F.monotonically_increasing_id().alias("row"),
        "key",
        "doc_id",
        "set.n_shingles",
        F.when(is_empty, F.col("key").cast("binary"))
        .otherwise(profiles.set.digest)
        .alias("digest"),
        "set.slice",
    )


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    values = np.concatenate([np.empty(0, np.int64), *arrays])
    return list_array(values, counts_to_offsets([len(array) for array in arrays]))


def _deduplicate_sets(rows: DataFrame, singleton_counts: DataFrame) -> DataFrame:
    """Return one row per distinct set, with its row count (``copies``) and canonical row (``first``)."""
    sort_key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")
    return (
        rows.join(singleton_counts, "row", "left")
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("row").alias("node"),
            F.min(sort_key).alias("first"),
            F.count("*").alias("copies"),
            F.zeroifnull(F.max("n_lone")).alias("n_lone"),
        )
    )


def _with_shingles(nodes: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Recompute each node's full shingle set from the text of its canonical row."""

    @F.arrow_udf("array<long>")
    def compute_shingles(column: pa.Array) -> pa.Array:
        return _to_list_array(list(shingle_sets(column, width)))

    keyed_nodes = nodes.select("first.key", "node", "copies", "n_shingles").hint(
        "shuffle_hash"
    )
    node_texts = (
        texts.select("key", "text").join(keyed_nodes, "key").dropDuplicates(["key"])
    )
    return node_texts.select(
        "node", "copies", "n_shingles", compute_shingles("text").alias("shingles")
    )


def _prune_by_singleton_count(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Keep the sets that have at most ``n - T`` singleton shingles."""
    singleton_counts = count_singleton_shingles(
        sets, "node", "shingles", F.col("n_shingles")
    )
    sets_with_counts = sets.join(singleton_counts.hint("shuffle_hash"), "node", "left")
    return sets_with_counts.where(
        F.zeroifnull("n_lone") <= _max_unmatched_shingles(ratio)
    ).drop("n_lone")


def _build_prefixes(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return each node's ``n - T + 1`` rarest shingles minus singletons, dropping empty prefixes.

    ``anchor`` is the minimum node containing the last prefix shingle; near duplicates usually share it.
    ``typicality`` is the sum of the prefix shingles' frequencies across nodes.
    """
    postings = sets.select("node", F.explode("shingles").alias("shingle"))
    shared_shingles = materialize_as_parquet(
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("node").alias("anchor"))
        .where(F.col("holders") > 1)
    )
    shared_by_node = (
        postings.join(shared_shingles.hint("shuffle_hash"), "shingle")
        .repartition("node")
        .groupBy("node")
        .agg(F.collect_list(F.struct("holders", "shingle", "anchor")).alias("shared"))
        .join(sets.select("node", "n_shingles").hint("shuffle_hash"), "node")
    )
    prefix_length = (
        _max_unmatched_shingles(ratio) + 1 - (F.col("n_shingles") - F.size("shared"))
    )
    prefix = F.slice(F.sort_array("shared"), 1, prefix_length.cast("int"))
    return (
        shared_by_node.where(prefix_length > 0)
        .select("node", "n_shingles", prefix.alias("prefix"))
        .select(
            "node",
            "n_shingles",
            F.col("prefix.shingle").alias("prefix"),
            F.element_at("prefix", -1).anchor.alias("anchor"),
            F.aggregate("prefix.holders", F.lit(0).cast("long"), F.try_add).alias(
                "typicality"
            ),
        )
    )
