"""Language-agnostic counts and ratios that describe text structure."""

import string

import numpy as np

from tickloom.llm.words import (
    Texts,
    Words,
    build_byte_class_table,
    mix_hash64,
    segment_sums,
    shingle_hashes,
)

REPEAT_WINDOW = 8

# Monotonic constraint on quality per statistic: 1 increasing, -1 decreasing, 0 unconstrained.
STATISTICS = {
    "log_words": 0,
    "log_word_length": 0,
    "log_words_per_line": 0,
    "single_use_share": 0,
    "short_word_share": 0,
    "digit_share": 0,
    "stops_per_word": 0,
    "capital_share": -1,
    "exclamations_per_word": -1,
    "symbols_per_word": -1,
    "duplicate_line_share": -1,
    "repeat_word_share": -1,
    "stutter_share": -1,
}

_SYMBOLS = build_byte_class_table(b"#*$%&|<>")
_CAPITALS = build_byte_class_table(string.ascii_uppercase.encode())
_DIGITS = build_byte_class_table(string.digits.encode())
_PUNCTUATION = build_byte_class_table(b".,;:")
_EXCLAMATIONS = build_byte_class_table(b"!?")
_UTF8_CONTINUATION_BYTES = build_byte_class_table(bytes(range(0x80, 0xC0)))
_SHORT_WORD_BYTES = 3


def text_counts(texts: Texts) -> dict[str, np.ndarray]:
    """Count words, lines and characters in each full text, splitting words on ASCII whitespace."""
    words = texts.words()
    # Salt with the text index so that hashes only match for equal words within the same text.
    hashes = words.hashes() ^ mix_hash64(words.owners.view(np.uint64))
    lengths = words.ends - words.starts
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    repeats_previous = np.zeros(len(hashes), bool)
    repeats_previous[1:] = hashes[1:] == hashes[:-1]
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(lengths, words.offsets)
        - texts.count(_UTF8_CONTINUATION_BYTES),
        "n_symbols": texts.count(_SYMBOLS),
        "n_lines": np.array([len(lines) for lines in lines_by_text], np.int64),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_by_text], np.int64
        ),
        "n_repeat_words": segment_sums(
            _in_repeated_window(words, hashes), words.offsets
        ),
        "n_single_use": segment_sums(~_is_duplicate(hashes), words.offsets),
        "n_stutters": segment_sums(repeats_previous, words.offsets),
        "n_short_words": segment_sums(lengths <= _SHORT_WORD_BYTES, words.offsets),
        "n_capitals": texts.count(_CAPITALS),
        "n_digits": texts.count(_DIGITS),
        "n_stops": texts.count(_PUNCTUATION),
        "n_exclamations": texts.count(_EXCLAMATIONS),
    }


def compute_statistics(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Return a matrix with one row per text and one column per entry of ``STATISTICS``.

    Texts with no words get an all-zero row.
    """
    num_words, num_chars, num_lines = (
        np.maximum(counts[name], 1) for name in ("n_words", "word_chars", "n_lines")
    )
    columns = {
        "log_words": np.log1p(counts["n_words"]),
        "log_word_length": np.log1p(counts["word_chars"] / num_words),
        "log_words_per_line": np.log1p(counts["n_words"] / num_lines),
        "single_use_share": counts["n_single_use"] / num_words,
        "short_word_share": counts["n_short_words"] / num_words,
        "digit_share": counts["n_digits"] / num_chars,
        "stops_per_word": counts["n_stops"] / num_words,
        "capital_share": counts["n_capitals"] / num_chars,
        "exclamations_per_word": counts["n_exclamations"] / num_words,
        "symbols_per_word": counts["n_symbols"] / num_words,
        "duplicate_line_share": counts["n_dup_lines"] / num_lines,
        "repeat_word_share": counts["n_repeat_words"] / num_words,
        "stutter_share": counts["n_stutters"] / num_words,
    }
    return np.column_stack([columns[name] for name in STATISTICS])


def _is_duplicate(hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once."""
    order = np.argsort(hashes)
    pair_starts = np.flatnonzero(np.diff(hashes[order]) == 0)
    repeated = np.zeros(len(hashes), bool)
    repeated[order[pair_starts]] = repeated[order[pair_starts + 1]] = True
    return repeated


def _in_repeated_window(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the words in a full-length window that occurs more than once in its text."""
    remaining = words.remaining
    window_starts = np.flatnonzero(remaining >= REPEAT_WINDOW)
    repeat_starts = window_starts[
        _is_duplicate(shingle_hashes(hashes, remaining, REPEAT_WINDOW)[window_starts])
    ]
    covered = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW):
        covered[repeat_starts + offset] = True
    return covered
