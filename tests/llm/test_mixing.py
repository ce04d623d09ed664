import math
from collections import Counter
from fractions import Fraction

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    has_no_python_udfs,
    with_conflicting_columns,
)
from tickloom.llm.mixing import Mixture, mix_sources, schedule_sources, tempered_mixture

SCHEMA = "doc_id long, source string, text string"


def make_source_documents(spark, sizes: dict):
    names = [name for name, size in sizes.items() for _ in range(size)]
    rows = [(n, name, "") for n, name in enumerate(names)]
    return spark.createDataFrame(rows, SCHEMA).coalesce(3)


def simulate_edf_schedule(weights: dict, block_counts: dict) -> list[str]:
    """Simulate earliest-deadline-first scheduling until the selected source has no blocks left."""
    emitted, order = Counter(), []
    while True:
        released = [
            name
            for name, w in weights.items()
            if math.floor(emitted[name] / w) <= len(order)
        ]
        name = min(
            released,
            key=lambda name: (math.ceil((emitted[name] + 1) / weights[name]), name),
        )
        if emitted[name] == block_counts[name]:
            return order
        emitted[name] += 1
        order.append(name)


@pytest.mark.parametrize(
    "shares",
    [
        {"a": 5, "b": 3, "c": 2},
        {"a": 1},
        {"a": 12} | {name: 1 for name in "bcdefghijkl"},
    ],
)
def test_schedule_matches_edf_simulation_with_lag_under_one_block(spark, shares):
    sizes = {
        name: 40 * share + index for index, (name, share) in enumerate(shares.items())
    }
    weights = {
        name: Fraction(share, sum(shares.values())) for name, share in shares.items()
    }
    scheduled_df = schedule_sources(
        make_source_documents(spark, sizes), Mixture(shares), block_rows=3
    )
    rows = scheduled_df.collect()
    slots = sorted({(row.slot, row.source) for row in rows if row.in_mix})

    assert has_no_python_udfs(scheduled_df)
    assert len({row.position for row in rows}) == sum(sizes.values())
    assert all(row.release <= row.slot < row.deadline for row in rows)
    block_counts = {name: math.ceil(size / 3) for name, size in sizes.items()}
    assert slots == list(enumerate(simulate_edf_schedule(weights, block_counts)))
    emitted = Counter()
    for slot, source in slots:
        emitted[source] += 1
        assert all(
            abs(emitted[name] - (slot + 1) * weight) < 1
            for name, weight in weights.items()
        )


def test_order_depends_on_seed_not_partitioning(spark, request):
    docs_df = make_source_documents(spark, {"a": 90, "b": 30})
    mixture = Mixture({"a": 1, "b": 1})
    baseline_rows = mix_sources(docs_df, mixture).collect()

    assert mix_sources(docs_df, mixture, seed=1).collect() != baseline_rows
    request.getfixturevalue("small_blocks")
    assert mix_sources(docs_df.repartition(5), mixture).collect() == baseline_rows


def test_tempering_downsamples_dominant_source_and_tiny_source_does_not_truncate_mix(
    spark,
):
    docs_df = make_source_documents(
        spark, {"hot": 1600, "tiny": 1, None: 3} | dict.fromkeys("abcdefgh", 400)
    )
    source_counts = Counter(
        row.source for row in mix_sources(docs_df, tempered_mixture(docs_df)).collect()
    )

    assert source_counts["hot"] == pytest.approx(800, rel=0.02)
    assert all(source_counts[name] >= 392 for name in "abcdefgh")


@pytest.mark.parametrize(
    "small",
    [
        {"few": 4, "more": 9},
        {None: 2} | {f"small{n}": 1 + n % 9 for n in range(200)},
    ],
    ids=["at 0.8 and 1.8 in 2048", "long tail"],
)
def test_small_sources_keep_all_rows_with_proportional_weights(spark, small):
    sizes = {f"usual{n}": 500 for n in range(20)} | small
    docs_df = make_source_documents(spark, sizes)
    rows = schedule_sources(docs_df, tempered_mixture(docs_df)).collect()
    block_counts = {name: math.ceil(size / 4) for name, size in sizes.items()}
    period = sum(block_counts.values())

    assert Counter(row.source for row in rows if row.in_mix) == sizes
    assert {row.slot for row in rows} == set(range(period))
    for row in rows:
        weight = Fraction(block_counts[row.source], period)
        assert row.weight == float(weight)
        assert row.release == math.floor(row.source_block / weight) <= row.slot
        assert row.deadline == math.ceil((row.source_block + 1) / weight) > row.slot


@pytest.mark.parametrize("stretch_slots", [1, 256])
def test_segmented_schedule_matches_edf_simulation(spark, monkeypatch, stretch_slots):
    monkeypatch.setattr("tickloom.llm.mixing.STRETCH_SLOTS", stretch_slots)
    shares = dict(
        zip("abcdefghijklmno", [3, 3, 3, 701, 1, 1, 1, 1, 97, 97, 2, 310, 5, 11, 43])
    )
    weights = {
        name: Fraction(share, sum(shares.values())) for name, share in shares.items()
    }
    targets_df = spark.createDataFrame(
        list(shares.items()), "source string, target_rows long"
    )
    scheduled_df = schedule_sources(
        make_source_documents(spark, shares), targets_df, block_rows=1
    )
    slots = sorted((row.slot, row.source) for row in scheduled_df.collect())

    assert has_no_python_udfs(scheduled_df)
    assert slots == list(enumerate(simulate_edf_schedule(weights, shares)))


def test_schedule_preserves_edge_case_rows(spark):
    rows = [(n, "a", text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        rows[0],
        (None, "a", "no id"),
        (50, None, "no source"),
        (51, "unnamed", ""),
    ]
    docs_df = spark.createDataFrame(rows, SCHEMA)
    docs_df = with_conflicting_columns(docs_df, "slot", "lane", "row", "block", "rank")
    pooled = schedule_sources(
        docs_df, Mixture({"a": 2, "absent": 1}, others=1), 1
    ).collect()
    unpooled = schedule_sources(docs_df, Mixture({"a": 1})).collect()

    assert Counter(tuple(row[:3]) for row in pooled) == Counter(rows)
    assert len({row.slot for row in pooled}) == len(rows)
    assert {(row.lane, row.row, row.block, row.rank) for row in pooled} == {
        ("clash",) * 4
    }
    assert {row.doc_id for row in unpooled if row.slot is None and not row.in_mix} == {
        50,
        51,
    }


def test_empty_input_returns_no_rows(spark):
    docs_df = make_source_documents(spark, {})
    assert mix_sources(docs_df, tempered_mixture(docs_df)).collect() == []


@pytest.mark.parametrize("shares", [{}, {"a": -1, "b": 2}, {"a": 10**6}])
def test_mixture_rejects_invalid_shares(shares):
    with pytest.raises(ValueError):
        Mixture(shares)
