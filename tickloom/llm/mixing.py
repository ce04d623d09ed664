"""Interleave sources at target weights using Pfair scheduling (Baruah et al., 1996).

Each source is shuffled and split into blocks. For a source with weight ``w``, block ``k``
(zero-based) is released at slot ``floor(k / w)`` and due before slot ``ceil((k + 1) / w)``. Each
slot is assigned the released block with the earliest deadline. This meets every deadline, so after
any number of slots each source is less than one block from its exact share.

With integer shares, the schedule repeats with a period equal to the sum of the shares. One period
of any length is computed in parallel over slot ranges, and each block's slot is then derived with
a join and a multiplication. Only built-in Spark expressions are used.

Sources with equal shares have the same releases and deadlines, so they can be grouped into one
lane and scheduled round-robin as its members. A period of ``n`` slots then has fewer than
``sqrt(2 * n)`` lanes with a nonzero share, regardless of the number of sources.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm.expressions import empty_array, let, make_struct
from tickloom.operators.blocks import BLOCK, BLOCKS_PER_PARTITION, sorted_blocks
from tickloom.operators.scans import running_count, scan
from tickloom.session import materialize_as_parquet

BLOCK_ROWS = 4
STRETCH_SLOTS = 256
MAX_PERIOD = 10_000

SCHEDULE_COLUMNS = [
    "weight",
    "source_block",
    "release",
    "deadline",
    "slot",
    "position",
    "in_mix",
]

_LANE_SCHEMA = "struct<lane: int, share: long, members: long, first_turn: long>"


@dataclass(frozen=True)
class Mixture:
    """Integer ``shares`` for named sources, plus one combined share for all ``others``.

    A source's weight is its share divided by the total, which must not exceed ``MAX_PERIOD``.
    """

    shares: Mapping[str, int]
    others: int = 0

    def __post_init__(self) -> None:
        if min(self.lane_shares) < 0 or not 0 < self.period <= MAX_PERIOD:
            raise ValueError(
                f"shares must not be negative, and must sum to 1 to {MAX_PERIOD}"
            )

    @property
    def lane_shares(self) -> list[int]:
        """The shares in tie-breaking order: named sources sorted by name, then ``others``."""
        return [*(self.shares[name] for name in sorted(self.shares)), self.others]

    @property
    def period(self) -> int:
        return sum(self.lane_shares)


def tempered_mixture(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Compute ``target_rows`` per ``source``, downsampling large sources and never upsampling.

    The reference size is that of the source containing the median document. Sources up to that
    size are kept in full. A source ``r`` times as large gets ``r ** exponent`` times the reference
    size. Rows with a null source are treated as one source.
    """
    counts = materialize_as_parquet(
        docs.groupBy("source").agg(F.count("*").alias("rows"))
    )
    median_size = F.lit(counts.agg(F.percentile("rows", 0.5, F.col("rows"))).first()[0])
    row_count = F.col("rows")
    target_rows = F.least(
        row_count, median_size * (row_count / median_size) ** exponent
    )
    return counts.select("source", target_rows.alias("target_rows"))


def schedule_sources(
    docs: DataFrame,
    mixture: Mixture | DataFrame,
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Assign each row a position in the training mix, adding or replacing these columns:

    - ``weight``: the weight of the row's ``source``.
    - ``source_block``: the index of its block of ``block_rows`` rows within that source.
    - ``release``, ``deadline`` and ``slot`` of that block, with release <= slot < deadline.
    - ``position``: the row's position in the training order.
    - ``in_mix``: whether the slot precedes the first slot whose source is exhausted. Later rows
      are surplus and cannot be used at the target weights.

    ``mixture`` may be a DataFrame with one row per ``source`` and its ``target_rows``. A source's
    share is then the number of blocks needed for those rows, rounded up so that a final partial
    block is included in the mix. Sources missing from that DataFrame have no share.

    Rows are shuffled within a source by a hash of ``doc_id`` and ``seed``, independent of
    partitioning. Rows with duplicate or null ids get adjacent ranks in nondeterministic order. A
    null source falls under ``Mixture.others``. Rows of a source without a share have no slot, and
    a source without rows leaves its slots empty. Text is not read, and empty input yields empty
    output.
    """
    if block_rows < 1:
        raise ValueError("a block needs at least one row")
    spark = docs.sparkSession
    if isinstance(mixture, Mixture):
        sources, lane_sizes = _build_lanes_by_name(spark, mixture)
    else:
        sources, lane_sizes = _build_lanes_by_share(mixture, block_rows)
    *first_turns, period = accumulate(
        (share * members for share, members in lane_sizes), initial=0
    )
    lanes = [
        {
            "lane": lane,
            "share": share,
            "members": members,
            "first_turn": first_turns[lane],
        }
        for lane, (share, members) in enumerate(lane_sizes)
    ]
    lane_table = F.broadcast(
        spark.range(1).select(F.inline(_array_literal(lanes, _LANE_SCHEMA)))
    )
    turn_slots = materialize_as_parquet(
        _schedule_period(spark, [lane for lane in lanes if lane["share"]], period)
    )
    lane_rows = _assign_lanes(docs, sources, len(lanes) - 1, seed)
    block = F.col("source_block")
    share = F.nullif("share", F.lit(0))

    def with_slot(blocks: DataFrame) -> DataFrame:
        turn = F.col("first_turn") + block % share * F.col("members") + F.col("member")
        blocks_with_turn = blocks.join(lane_table, "lane").withColumn("turn", turn)
        slot = _int_div(block, share) * period + F.col("slot")
        return blocks_with_turn.join(turn_slots, "turn", "left").withColumn(
            "slot", slot
        )

    first_missing_block = F.ceil(F.count("*") / block_rows).alias("source_block")
    exhaustion_slots = with_slot(
        lane_rows.groupBy("lane", "member").agg(first_missing_block)
    )
    cutoff_slot = exhaustion_slots.agg(F.min("slot")).first()[0] or 0

    ranked = scan(lane_rows, ["lane", "member"], ["draw"], rank=running_count())
    row_index = F.col("rank") - 1
    ranked = with_slot(
        ranked.withColumn("source_block", _int_div(row_index, F.lit(block_rows)))
    )
    columns = {
        "weight": F.zeroifnull(share / period),
        "source_block": block,
        "release": _release_slot(block, share, period),
        "deadline": _deadline_slot(block, share, period),
        "slot": F.col("slot"),
        "position": F.col("slot") * block_rows + row_index % block_rows,
        "in_mix": F.coalesce(F.col("slot") < cutoff_slot, F.lit(False)),
    }
    input_columns = (
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in columns
    )
    return ranked.select(
        *input_columns, *(columns[name].alias(name) for name in SCHEDULE_COLUMNS)
    )


def mix_sources(
    docs: DataFrame,
    mixture: Mixture | DataFrame,
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Return the rows :func:`schedule_sources` marks ``in_mix``, unchanged, in training order."""
    packed = docs.select("doc_id", "source", F.struct("*").alias("whole"))
    scheduled = schedule_sources(packed, mixture, block_rows, seed)
    return scheduled.where("in_mix").orderBy("position").select("whole.*")


def _int_div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _to_decimal(number: Column) -> Column:
    """Cast an integer to decimal so that products can exceed 64 bits without overflow."""
    return number.cast("decimal(19, 0)")


def _release_slot(block: Column, share: Column, period: int) -> Column:
    return _int_div(_to_decimal(block) * period, share)


def _deadline_slot(block: Column, share: Column, period: int) -> Column:
    return _int_div(_to_decimal(block + 1) * period + (share - 1), share)


def _count_released_before(slot: Column, share: Column, period: int) -> Column:
    return _int_div(_to_decimal(slot) * share + (period - 1), F.lit(period))


def _array_literal(values: list, element_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def _build_lanes_by_name(
    spark: SparkSession, mixture: Mixture
) -> tuple[DataFrame, list[tuple]]:
    """Return a (``source``, ``lane``, ``member``) lookup and each lane's (share, member count).

    The last lane is reserved for ``mixture.others``.
    """
    indexed_sources = F.posexplode(
        _array_literal(sorted(mixture.shares), "string")
    ).alias("lane", "source")
    sources = spark.range(1).select(indexed_sources, F.lit(0).alias("member"))
    return F.broadcast(sources), [(share, 1) for share in mixture.lane_shares]


def _build_lanes_by_share(
    targets: DataFrame, block_rows: int
) -> tuple[DataFrame, list[tuple]]:
    """Like :func:`_build_lanes_by_name`, but with one lane per distinct share.

    Lanes and their members are ordered by source name.
    """
    shares = targets.select(
        "source", F.ceil(F.col("target_rows") / block_rows).alias("share")
    )
    blocks = sorted_blocks(shares.where(F.col("share") > 0), "share", "source")
    lanes = blocks.groupBy("share").agg(
        F.count("*").alias("n"), F.min("source").alias("name")
    )
    lane_sizes = [(lane.share, lane.n) for lane in lanes.orderBy("name").collect()]
    indexed_shares = F.posexplode(
        _array_literal([share for share, _ in lane_sizes], "long")
    ).alias("lane", "share")
    sources = (
        scan(blocks, ["share"], ["source"], rank=running_count())
        .join(
            F.broadcast(targets.sparkSession.range(1).select(indexed_shares)), "share"
        )
        .select("source", "lane", (F.col("rank") - 1).alias("member"))
    )
    return materialize_as_parquet(sources), [*lane_sizes, (0, 1)]


def _assign_lanes(
    docs: DataFrame, sources: DataFrame, default_lane: int, seed: int
) -> DataFrame:
    """Assign each ``row`` a ``lane``, a ``member`` and a hashed sort key, ``draw``.

    Large sources are split by bucketing ``draw`` into ranges.
    """
    num_ranges = BLOCKS_PER_PARTITION * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sort_key = F.xxhash64("doc_id", F.lit(seed))
    return (
        docs.select(
            F.col("source").alias("name"),
            sort_key.alias("draw"),
            F.struct("*").alias("row"),
        )
        .join(sources, F.col("name").eqNullSafe(F.col("source")), "left")
        .select(
            F.coalesce("lane", F.lit(default_lane)).alias("lane"),
            F.coalesce("member", F.lit(0)).alias("member"),
            F.shiftright("draw", 64 - num_ranges.bit_length()).alias(BLOCK),
            "draw",
            "row",
        )
    )


def _schedule_period(spark: SparkSession, lanes: list[dict], period: int) -> DataFrame:
    """Assign a ``turn`` to each ``slot`` of one period, earliest deadline first.

    A lane's turns are numbered from its ``first_turn``, cycling through its members for each block.
    """

    def make_candidate(lane: Column, num_scheduled: Column) -> Column:
        block = _int_div(num_scheduled, lane.members)
        return make_struct(
            deadline=_deadline_slot(block, lane.share, period),
            turn=lane.first_turn + num_scheduled,
            release=_release_slot(block, lane.share, period),
            done=num_scheduled,
            lane=lane,
        )

    def schedule_slot(state: Column, slot: Column) -> Column:
        def advance_state(turn: Column) -> Column:
            candidates = F.transform(
                state.bids,
                lambda c: F.when(
                    c.turn == turn, make_candidate(c.lane, c.done + 1)
                ).otherwise(c),
            )
            return make_struct(
                bids=candidates, turns=F.concat(state.turns, F.array(turn))
            )

        return let(
            F.array_min(F.filter(state.bids, lambda c: c.release <= slot)).turn,
            advance_state,
        )

    candidates = F.transform(
        "progress", lambda entry: make_candidate(entry.lane, entry.done)
    )
    initial_state = make_struct(bids=candidates, turns=empty_array("long"))
    turns = F.aggregate(
        F.sequence("start", "last"),
        initial_state,
        schedule_slot,
        lambda state: state.turns,
    )
    return (
        _build_slot_ranges(spark, lanes, period)
        .select("start", F.posexplode_outer(turns).alias("step", "turn"))
        .select("turn", (F.col("start") + F.col("step")).alias("slot"))
    )


def _build_slot_ranges(
    spark: SparkSession, lanes: list[dict], period: int
) -> DataFrame:
    """Build slot ranges from ``start`` to ``last``, each with every lane's initial ``progress``.

    No slot is idle, so the backlog at a slot is the number of blocks released before it minus the
    elapsed slots. No deadline is missed, so only a source's latest block can be pending. That
    block's ``room`` is the minimum backlog since its release, an upper bound on the number of
    pending blocks released at the same slot or earlier.
    """
    range_size = max(STRETCH_SLOTS, len(lanes))
    lane_array = _array_literal(lanes, _LANE_SCHEMA)
    num_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")), period // range_size + 1
    )
    start = F.col("start")
    share = F.col("lane.share")
    released = F.col("released")

    def compute_backlog(slot: Column) -> Column:
        return F.aggregate(
            lane_array,
            -slot,
            lambda acc, lane: acc
            + lane.members * _count_released_before(slot, lane.share, period),
        )

    lookback_start = F.greatest(start - range_size + 1, F.lit(0))
    release = _release_slot(released - 1, share, period)
    backlog_offset = F.greatest(release + 1 - lookback_start, F.lit(0)).cast("int")
    block_window = Window.partitionBy("lane.lane", "released").orderBy("start")
    latest_block = make_struct(
        deadline=_deadline_slot(released - 1, share, period),
        lane=F.col("lane"),
        release=release,
        room=F.min("lowest").over(block_window),
        done=released * F.col("lane.members"),
    )
    last_slot = F.least(start + range_size, F.lit(period)) - 1
    return (
        spark.range(0, period, range_size, num_partitions)
        .toDF("start")
        .withColumn(
            "backlogs", F.transform(F.sequence(lookback_start, start), compute_backlog)
        )
        .withColumn("lane", F.explode(lane_array))
        .withColumn("released", _count_released_before(start, share, period))
        .withColumn(
            "lowest", F.array_min(F.slice("backlogs", backlog_offset + 1, range_size))
        )
        .select("start", latest_block.alias("newest"))
        .repartition(num_partitions, "start")
        .groupBy("start")
        .agg(F.sort_array(F.collect_list("newest"), asc=False).alias("newest"))
        .select(
            "start",
            last_slot.alias("last"),
            _subtract_backlog(F.col("newest")).alias("progress"),
        )
    )


def _subtract_backlog(latest_blocks: Column) -> Column:
    """Subtract pending blocks from ``done``, latest deadline first, up to the ``room`` limit."""

    def subtract_pending(entries: Column, block: Column) -> Column:
        def update_entry(entry: Column, num_pending: Column) -> Column:
            capacity = entry.room - num_pending * (entry.release >= block.release).cast(
                "long"
            )
            num_scheduled = entry.done - num_pending * (
                entry.lane.lane == block.lane.lane
            ).cast("long")
            return entry.withField("room", capacity).withField("done", num_scheduled)

        capacity = F.array_min(
            F.filter(entries, lambda entry: entry.release >= block.release).room
        )
        num_pending = F.least(block.lane.members, capacity)
        return let(
            num_pending,
            lambda n: F.transform(entries, lambda entry: update_entry(entry, n)),
        )

    return F.aggregate(latest_blocks, latest_blocks, subtract_pending)
