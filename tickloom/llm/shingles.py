"""Word shingle sets, represented as sorted 64-bit hashes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tickloom.llm.words import run_start_mask, iter_text_slices, shingle_hashes


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the distinct ``width``-word shingle hashes of each text, after ASCII lowercasing.

    A shorter text has a single shingle covering all its words. A text with no words has none.
    """
    for texts in iter_text_slices(column):
        words = texts.lower().words()
        window_hashes = shingle_hashes(words.hashes(), words.remaining, width).view(
            np.int64
        )
        for start, count in zip(words.offsets.tolist(), words.counts.tolist()):
            shingles = np.sort(
                window_hashes[start : start + max(count - width + 1, min(count, 1))]
            )
            yield shingles[run_start_mask(shingles)]
