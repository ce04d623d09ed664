import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    prose,
    with_conflicting_columns,
    words,
)
from tickloom.llm import jaccard_join
from tickloom.llm.divide_skip import InvertedIndex
from tickloom.llm.jaccard_join import drop_near_duplicates, jaccard_groups
from tickloom.llm.lone_shingles import count_singleton_shingles


def shingles(text: str | None, width: int) -> set:
    tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    starts = range(max(len(tokens) - width + 1, 1))
    return (
        {tuple(tokens[start : start + width]) for start in starts} if tokens else set()
    )


def brute_force_jaccard_groups(
    rows: list[tuple], width: int, threshold: Fraction
) -> list[tuple]:
    sets = [shingles(text, width) for _, text in rows]
    groups = [{n} for n in range(len(rows))]
    degrees = Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and overlap >= threshold * (len(sets[a]) + len(sets[b]) - overlap):
            degrees.update((a, b))
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    ids = [[rows[n][0] for n in group if rows[n][0] is not None] for group in groups]
    return [
        (r[0], len(sets[n]), min(ids[n], default=None), degrees[n])
        for n, r in enumerate(rows)
    ]


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(2)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    original = prose(rng, 120)
    boilerplate = prose(rng, 150)
    texts += [
        replace_random_words(rng, original, rng.randint(0, 3)) for _ in range(150)
    ]
    texts += [f"{boilerplate} {prose(rng, rng.randint(1, 40))}" for _ in range(60)]
    for length in (3, 6, 20, 50, 400, 20_000):
        text = prose(rng, length)
        texts += [
            text,
            *(
                replace_random_words(rng, text, 1 + length // n)
                for n in (200, 70, 50, 30)
            ),
        ]
    tokens = words(rng, 400)
    texts += [" ".join(tokens[start : start + 100]) for start in range(0, 300, 6)]
    # At width 4, the first pair shares exactly 17 of 20 shingles (0.85); the second shares 16.
    texts += [" ".join(f"w{n}" for n in range(count)) for count in (23, 20)]
    texts += [" ".join(f"v{n}" for n in range(count)) for count in (23, 19)]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-5))
    return [
        *rows,
        *rows[:20],
        (None, original),
        (None, "alone"),
        (3, "a second text of this id"),
    ]


@pytest.mark.parametrize(
    "width, percent, block", [(4, 85, 1000), (5, 80, 2**18), (1, 30, 5000)]
)
def test_groups_and_link_counts_match_brute_force(spark, corpus, width, percent, block):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, corpus), "key", "row", "node", "digest", "n_shingles"
    )
    result_df = jaccard_groups(docs_df, width, percent / 100, block)
    assert_same_rows(
        result_df, brute_force_jaccard_groups(corpus, width, Fraction(percent, 100))
    )


@pytest.mark.parametrize("width, percent, block", [(5, 80, 1000), (2, 60, 300)])
def test_deduplication_with_group_pruning_matches_brute_force(
    spark, corpus, width, percent, block
):
    rows = list({doc_id: text for doc_id, text in corpus if doc_id is not None}.items())
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, rows), width, percent / 100, block
    )
    group_ids = {
        row[2]
        for row in brute_force_jaccard_groups(rows, width, Fraction(percent, 100))
    }
    assert_same_rows(deduplicated_df, [row for row in rows if row[0] in group_ids])


def test_variants_just_below_threshold_do_not_scan_all_blocks_of_large_group(
    spark, monkeypatch
):
    rng = random.Random(4)
    original_search = jaccard_join.search_tiles
    probe_counts = []
    original_words = words(rng, 200)

    def make_variant(doc_id: int, num_edits: int) -> str:
        positions = rng.sample(range(4, 196, 5), num_edits)
        return " ".join(
            f"edit{doc_id}" if n in positions else word
            for n, word in enumerate(original_words)
        )

    def search_spy(sets, home_blocks, probes_df, *args, **kwargs):
        probe_counts.append(probes_df.count())
        return original_search(sets, home_blocks, probes_df, *args, **kwargs)

    monkeypatch.setattr(jaccard_join, "search_tiles", search_spy)
    rows = [
        (n, make_variant(n, num_edits))
        for n, num_edits in enumerate([0, *[1, 4, 5, 6] * 100])
    ]
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, rows), 5, 0.8, 2000)

    group_ids = {row[2] for row in brute_force_jaccard_groups(rows, 5, Fraction(4, 5))}
    assert len(group_ids) == 201
    assert_same_rows(deduplicated_df, [row for row in rows if row[0] in group_ids])
    assert sum(probe_counts) < len(rows)


@pytest.mark.parametrize("percent", [50, 80])
def test_finds_pairs_at_threshold_across_mixed_size_blocks(spark, percent):
    rng = random.Random(5)
    vocabulary = [f"w{n}" for n in range(16)]
    rows = [
        (n, " ".join(rng.sample(vocabulary, rng.randint(1, 16)))) for n in range(250)
    ]
    result_df = jaccard_groups(make_documents_df(spark, rows), 1, percent / 100, 20)
    assert_same_rows(
        result_df, brute_force_jaccard_groups(rows, 1, Fraction(percent, 100))
    )


@pytest.mark.parametrize("chunk", [50, 2**20])
def test_counts_singleton_shingles_across_chunks_and_buckets(spark, chunk):
    rng = random.Random(6)
    sets = {n * 1500: [2**63 - 1, *rng.sample(range(-999, 999), n)] for n in range(70)}
    sets |= {2**40: [-(2**63)], 2**40 + 1: []}
    shingles_df = spark.createDataFrame(
        list(sets.items()), "node long, shingles array<long>"
    )

    doc_freq = Counter(shingle for members in sets.values() for shingle in members)
    singleton_counts = Counter(
        node for node in sets for shingle in sets[node] if doc_freq[shingle] == 1
    )
    result_df = count_singleton_shingles(
        shingles_df, "node", "shingles", F.size("shingles"), chunk
    )
    assert_same_rows(result_df, list(singleton_counts.items()))


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    rng = random.Random(3)
    text, other = prose(rng, 200), prose(rng, 200)
    rows = [
        (4, text),
        (4, text),
        (7, replace_random_words(rng, text, 1)),
        (None, text),
        (9, other),
        (1, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows), "key", "row")
    )

    assert deduplicated_df.columns == ["doc_id", "text", "key", "row"]
    assert_same_rows(
        deduplicated_df,
        [(*row, "clash", "clash") for row in [(4, text), (9, other), (1, None)]],
    )


def test_empty_input_returns_no_groups(spark):
    assert jaccard_groups(make_documents_df(spark, [])).collect() == []


@given(
    st.lists(st.sets(st.integers(0, 14), min_size=1), min_size=1, max_size=40),
    st.sets(st.integers(0, 16), min_size=1),
    st.integers(1, 12),
    st.integers(0, 40),
)
def test_divide_skip_matches_brute_force_overlap_counts(
    sets, query, min_overlap, end_index
):
    end_index = min(end_index, len(sets))
    index = InvertedIndex([np.array(sorted(members)) for members in sets])
    matches, overlaps = index.search(np.array(sorted(query)), min_overlap, end_index)

    overlap_counts = [
        (n, len(members & query)) for n, members in enumerate(sets[:end_index])
    ]
    assert list(zip(matches, overlaps)) == [
        pair for pair in overlap_counts if pair[1] >= min_overlap
    ]
