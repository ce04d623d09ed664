"""Byte-level BPE codec for ``tokenizer.json`` vocabularies, with chunk boundary repair."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from tickloom.llm.words import WHITESPACE, build_byte_class_table, counts_to_offsets

# Byte-level pre-tokenization pattern. BPE merges never cross the resulting pieces.
PIECE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Bytes that a byte-level vocabulary maps to themselves; the rest map to code points from U+0100.
PRINTABLE_BYTES = (range(0x21, 0x7F), range(0xA1, 0xAD), range(0xAE, 0x100))

# tiktoken's regex engine overflows its stack on very long runs of whitespace.
_MAX_FAST_PATH_WORD_BYTES = 2**16
_IS_SPACE = build_byte_class_table(WHITESPACE)
_IS_SPACE_FINAL_BYTE = build_byte_class_table(
    bytes({chr(c).encode()[-1] for c in range(0x3001) if chr(c).isspace()})
)


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by id, the added tokens, and the source tokenizer JSON."""

    tokens: tuple[bytes, ...]
    added: dict[str, int]
    definition: str

    @classmethod
    def from_json(cls, definition: str) -> "Vocabulary":
        """Parse tokenizer JSON. Raise ``ValueError`` unless it is plain byte-level BPE."""
        config = json.loads(definition)
        if not _is_plain_byte_level(config):
            raise ValueError(
                "expected byte-level BPE with ids in merge order and no normaliser"
            )
        printable = [value for values in PRINTABLE_BYTES for value in values]
        non_printable = sorted(set(range(256)) - set(printable))
        byte_decoder = {
            0x100 + index: value for index, value in enumerate(non_printable)
        }
        added = {token["content"]: token["id"] for token in config["added_tokens"]}
        vocab = config["model"]["vocab"]
        tokens = {
            n: text.translate(byte_decoder).encode("latin-1")
            for text, n in vocab.items()
        }
        tokens |= {n: text.encode() for text, n in added.items()}
        return cls(
            tuple(tokens.get(n, b"") for n in range(max(tokens) + 1)), added, definition
        )

    @property
    def id_type(self) -> np.dtype:
        """The smallest integer dtype that fits every token id."""
        return np.min_scalar_type(len(self.tokens) - 1)


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel"):
        return False
    if (
        config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or any(map(model.get, unsupported_options))
    ):
        return False
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merged_ids = [model["vocab"]["".join(pair)] for pair in pairs]
    whitespace_sensitive = any(
        token["lstrip"] or token["rstrip"] or token["single_word"] or c.isspace()
        for token in config["added_tokens"]
        for c in token["content"]
    )
    return (
        pre_tokenizer.get("use_regex", True)
        and not whitespace_sensitive
        and merged_ids == sorted(merged_ids)
    )


def find_word_boundaries(text: bytes) -> np.ndarray:
    """Return the offsets of both ends and of ASCII whitespace known to follow non-whitespace.

    No pre-tokenized piece or added token crosses such a boundary or depends on text beyond it,
    so the span between two boundaries encodes to the same tokens in any context.
    """
    is_space = np.frombuffer(text.translate(_IS_SPACE), bool)
    maybe_space = np.frombuffer(text.translate(_IS_SPACE_FINAL_BYTE), bool)
    return np.concatenate(
        [[0], np.flatnonzero(is_space[1:] > maybe_space[:-1]) + 1, [len(text)]]
    )


class Codec:
    """Encodes and decodes individual texts. Create one instance per task."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._tokens = np.array([*vocabulary.tokens, b""], object)
        self._lengths = np.array([len(token) for token in vocabulary.tokens])
        self.id_type = vocabulary.id_type

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        added = self._vocabulary.added
        added_ids = set(added.values())
        ranks = {
            t: n
            for n, t in enumerate(self._vocabulary.tokens)
            if t and n not in added_ids
        }
        return tiktoken.Encoding(
            "corpus", pat_str=PIECE_PATTERN, mergeable_ranks=ranks, special_tokens=added
        )

    @cached_property
    def _sturdy(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._vocabulary.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, text: bytes) -> np.ndarray:
        """Encode UTF-8 text to token ids, recognising any added tokens in the text."""
        if (
            len(text) > _MAX_FAST_PATH_WORD_BYTES
            and np.diff(find_word_boundaries(text)).max() > _MAX_FAST_PATH_WORD_BYTES
        ):
            ids = self._sturdy.encode(text.decode(), add_special_tokens=False).ids
        else:
            ids = self._fast.encode_to_numpy(
                text.decode(), allowed_special="all", disallowed_special=()
            )
        return np.asarray(ids, self.id_type)

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to bytes, skipping out-of-vocabulary ids."""
        return b"".join(self._tokens.take(ids.astype(np.uint32), mode="clip").tolist())

    def repair(
        self, text: bytes, ids: np.ndarray, chunk_boundaries: Sequence[int]
    ) -> np.ndarray:
        """Return the exact ids of ``text`` from its chunks' ids and boundary byte offsets.

        A window around each boundary is re-encoded and expanded by one word on each side until
        its first and last tokens match those of the chunked encoding.
        """
        word_bounds = find_word_boundaries(text)
        token_offsets = counts_to_offsets(self._lengths[ids])
        pieces, word_cursor, token_cursor = [], 0, 0
        for next_bound in np.searchsorted(word_bounds, chunk_boundaries).tolist():
            if next_bound <= word_cursor:
                continue
            low, high = next_bound - 1, next_bound
            while True:
                start, end = token_offsets.searchsorted(
                    (word_bounds[low], word_bounds[high])
                )
                window_ids = self.encode(text[word_bounds[low] : word_bounds[high]])
                left_matches = low == word_cursor or window_ids[0] == ids[start]
                if left_matches and (
                    high == len(word_bounds) - 1 or window_ids[-1] == ids[end - 1]
                ):
                    break
                low = max(low - 1, word_cursor)
                high = min(high + 1, len(word_bounds) - 1)
            pieces += [ids[token_cursor:start], window_ids]
            word_cursor, token_cursor = high, end
        return np.concatenate([*pieces, ids[token_cursor:]])
