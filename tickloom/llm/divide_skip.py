"""T-occurrence search over an inverted index using DivideSkip (Li, Lu and Lu, 2008).

The posting lists of a query's shingles are split by length. With ``L`` long lists, a document
that appears in ``T`` lists must appear in at least ``T - L`` short ones. The short lists are merged
with a heap, skipping documents that cannot reach that count, and the long lists are probed only
for the remaining candidates.

Posting lists are run-length encoded, since near-duplicates produce runs of consecutive ids.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from tickloom.llm.words import concat_ranges, run_start_mask

# The cost of a probe relative to a heap step, as measured in the paper.
MU = 0.0085


class InvertedIndex:
    """Maps each shingle to the documents containing it. Document ids are input positions."""

    def __init__(self, shingle_sets: Sequence[np.ndarray]):
        self.sizes = np.array([len(shingles) for shingles in shingle_sets])
        shingles = np.concatenate(shingle_sets)
        order = np.argsort(shingles, kind="stable")
        shingles, doc_ids = (
            shingles[order],
            np.repeat(np.arange(len(shingle_sets)), self.sizes)[order],
        )
        is_list_start = run_start_mask(shingles)
        run_offsets = np.flatnonzero(
            is_list_start | run_start_mask(doc_ids - np.arange(len(doc_ids)))
        )

        self._shingles = shingles[is_list_start]
        self._lengths = np.diff(np.flatnonzero(is_list_start), append=len(shingles))
        self._first_runs = np.append(
            np.flatnonzero(is_list_start[run_offsets]), len(run_offsets)
        )
        self._starts = doc_ids[run_offsets]
        self._ends = self._starts + np.diff(run_offsets, append=len(shingles))
        # Keys ascend across all runs of all lists, so one binary search finds a run in any list.
        self._stride = len(shingle_sets) + 1
        self._end_keys = (
            np.cumsum(is_list_start)[run_offsets] - 1
        ) * self._stride + self._ends
        self._start_list, self._end_list = self._starts.tolist(), self._ends.tolist()

    def search(
        self, query: np.ndarray, min_overlap: int, before: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and overlap counts of documents with at least ``min_overlap`` query shingles.

        Only document ids below ``before`` are considered.
        """
        list_ids = np.searchsorted(self._shingles, query)
        list_ids = list_ids[self._shingles.take(list_ids, mode="clip") == query]
        list_ids = list_ids[self._starts[self._first_runs[list_ids]] < before]
        if len(list_ids) < min_overlap:
            return np.empty(0, np.int64), np.empty(0, np.int64)

        list_ids = list_ids[np.argsort(-self._lengths[list_ids], kind="stable")]
        long_count = min(
            int(min_overlap / (MU * math.log2(self._lengths[list_ids[0]]) + 1)),
            min_overlap - 1,
        )
        doc_ids, overlaps = self._merge_skip(
            list_ids[long_count:], min_overlap - long_count, before
        )
        if len(doc_ids) and long_count:
            overlaps += self._probe(list_ids[:long_count], doc_ids)
        is_match = overlaps >= min_overlap
        return doc_ids[is_match], overlaps[is_match]

    def _merge_skip(
        self, list_ids: np.ndarray, min_overlap: int, before: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids below ``before`` found in at least ``min_overlap`` lists, and their counts."""
        starts, ends = self._start_list, self._end_list
        first_runs, stops = (
            self._first_runs[list_ids].tolist(),
            self._first_runs[list_ids + 1].tolist(),
        )
        # Each list is in one heap: pending, keyed by next run start, or active, keyed by run end.
        pending = [(starts[run], run, stop) for run, stop in zip(first_runs, stops)]
        heapify(pending)
        active, matches, cursor = [], [], 0
        while len(pending) + len(active) >= min_overlap:
            while len(active) < min_overlap or (pending and pending[0][0] <= cursor):
                start, run, stop = heappop(pending)
                heappush(active, (ends[run], run, stop))
                if start > cursor:
                    cursor = start
            if cursor < active[0][0] and cursor < before:
                match_end = min(
                    active[0][0], pending[0][0] if pending else before, before
                )
                matches.append((cursor, match_end - cursor, len(active)))
                cursor = match_end
            if cursor >= before:
                break
            while active and active[0][0] <= cursor:
                _, run, stop = heappop(active)
                run = bisect_right(ends, cursor, run + 1, stop)
                if run < stop:
                    heappush(pending, (starts[run], run, stop))
        first_runs, counts, overlaps = np.array(matches, np.int64).reshape(-1, 3).T
        return concat_ranges(first_runs, counts), np.repeat(overlaps, counts)

    def _probe(self, list_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Count the lists containing each document, using binary search from the smaller side."""
        first_runs = self._first_runs[list_ids]
        run_counts = self._first_runs[list_ids + 1] - first_runs
        if len(doc_ids) * len(list_ids) <= 2 * run_counts.sum():
            keys = list_ids[:, None] * self._stride + doc_ids
            runs = np.searchsorted(self._end_keys, keys, "right")
            in_list = runs < (first_runs + run_counts)[:, None]
            return (in_list & (self._starts.take(runs, mode="clip") <= doc_ids)).sum(
                axis=0
            )

        runs = concat_ranges(first_runs, run_counts)
        positions = np.searchsorted(doc_ids, np.arange(self._stride))
        start_counts = np.bincount(
            positions[self._starts[runs]], minlength=len(doc_ids) + 1
        )
        end_counts = np.bincount(
            positions[self._ends[runs]], minlength=len(doc_ids) + 1
        )
        return np.cumsum(start_counts - end_counts)[:-1]
