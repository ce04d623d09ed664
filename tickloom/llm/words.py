"""Vectorised word tokenisation of Arrow text buffers into NumPy byte spans and 64-bit hashes."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are about 20 times the text size, so Arrow batches are processed in slices.
SLICE_BYTES = 2**18

WHITESPACE = b" \t\n\x0b\x0c\r"

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def build_byte_class_table(members: bytes) -> bytes:
    """Build a translation table that maps ``members`` to 1 and all other bytes to 0."""
    return bytes(value in members for value in range(256))


NOT_WHITESPACE = build_byte_class_table(
    bytes(value for value in range(256) if value not in WHITESPACE)
)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each pair of start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum ``values`` between consecutive offsets along the last axis, which they must span."""
    non_empty = offsets[1:] > offsets[:-1]
    sums = np.zeros((*values.shape[:-1], len(non_empty)), dtype)
    sums[..., non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], axis=-1, dtype=dtype
    )
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


@dataclass(frozen=True)
class Words:
    """Byte spans of words in ``data``; text ``i`` has the spans ``offsets[i]:offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    @property
    def remaining(self) -> np.ndarray:
        """The number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.starts))

    def stems(self, length: int) -> "Words":
        """Truncate each word to its first ``length`` bytes."""
        ends = np.minimum(self.ends, self.starts + length)
        return Words(self.data, self.starts, ends, self.offsets)

    def hashes(self) -> np.ndarray:
        """Hash each word in full, reading it in 8-byte chunks."""
        chunks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix_hash64(
            chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )

        long_idx = np.flatnonzero(lengths > 8)
        counts = (lengths[long_idx] - 1) >> 3
        offsets = 8 * concat_ranges(np.ones_like(long_idx), counts)
        sizes = np.minimum(np.repeat(lengths[long_idx], counts) - offsets, 8)
        tails = (
            chunks[np.repeat(self.starts[long_idx], counts) + offsets]
            & _LOW_BYTE_MASKS[sizes]
        )
        tail_hashes = mix_hash64(tails + mix_hash64(offsets.view(np.uint64)))
        hashes[long_idx] += segment_sums(
            tail_hashes, counts_to_offsets(counts), np.uint64
        )
        return hashes + lengths.view(np.uint64) * _GOLDEN


def shingle_hashes(hashes: np.ndarray, remaining: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width``-word shingle starting at each word, truncated at the end of its text."""
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    shingles = hashes.copy()
    for shift in range(1, width):
        shingles *= _GOLDEN
        np.add(
            shingles,
            padded[shift : shift + len(hashes)],
            out=shingles,
            where=remaining > shift,
        )
    return mix_hash64(shingles)


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts, each terminated by a line feed that is not part of the text."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> "Texts":
        lengths = np.array([len(text) + 1 for text in texts], np.int64)
        return cls(b"\n".join([*texts, b""]), counts_to_offsets(lengths))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        bounds = self.offsets.tolist()
        return (self.data[start : end - 1] for start, end in zip(bounds, bounds[1:]))

    def lower(self) -> "Texts":
        """Lowercase ASCII letters, leaving all other characters unchanged."""
        return Texts(self.data.lower(), self.offsets)

    def flags(self, byte_class: bytes) -> np.ndarray:
        """Return a mask of the bytes in ``byte_class``, from :func:`build_byte_class_table`."""
        return np.frombuffer(self.data.translate(byte_class), bool)

    def count(self, byte_class: bytes) -> np.ndarray:
        """Count the bytes in ``byte_class`` for each text, including its trailing line feed.

        ``byte_class`` comes from :func:`build_byte_class_table`.
        """
        return np.diff(
            np.searchsorted(np.flatnonzero(self.flags(byte_class)), self.offsets)
        )

    def words(self, byte_class: bytes = NOT_WHITESPACE) -> Words:
        """Tokenise the texts into maximal runs of bytes in ``byte_class``.

        ``byte_class`` comes from :func:`build_byte_class_table` and must exclude the line feed.
        """
        boundaries = np.flatnonzero(np.diff(self.flags(byte_class), prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return Words(self.data, starts, ends, np.searchsorted(starts, self.offsets))


def iter_text_slices(column: pa.Array) -> Iterator[Texts]:
    """Yield one or more slices of about ``SLICE_BYTES`` from a binary column without nulls.

    Texts are never split, so an oversized text produces a larger slice.
    """
    starts = counts_to_offsets(pc.binary_length(column).to_numpy() + 1)[:-1]
    bounds = [0, *np.flatnonzero(np.diff(starts // SLICE_BYTES)) + 1, len(column)]
    for start, end in zip(bounds, bounds[1:]):
        yield Texts.of(column[start:end].to_pylist())
