import os
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)
from tickloom.llm.bpe import (
    chunk_bounds,
    decode_documents,
    encode_documents,
    load_vocabulary,
)
from tickloom.llm.bpe_codec import Codec
from tickloom.llm.queries import TOKENIZER_FILE
from tickloom.llm.words import Texts
from tickloom.session import configured, materialize_as_parquet

EDGE_CASE_FRAGMENTS = [
    "a",
    "the",
    " ",
    "  ",
    "\n",
    "'",
    "s",
    "ll",
    "1",
    "é",
    "\xa0",
    "\x85",
    "🙂",
]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return load_vocabulary(spark, TOKENIZER_FILE)


@pytest.fixture(scope="module")
def codec(vocabulary):
    return Codec(vocabulary)


@pytest.fixture(scope="module")
def whole():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("chunk_bytes", [8, 512])
def test_chunked_encoding_matches_reference_and_round_trips(
    spark, vocabulary, whole, chunk_bytes
):
    rng = random.Random(1)
    passage = prose(rng, 600)
    fuzz_text = "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=2000))
    texts = [
        *EDGE_CASE_TEXTS,
        fuzz_text,
        f"x{fuzz_text}y",
        " " * 70_000 + "end",
        prose(rng, 20_000),
    ]
    texts += [
        f"{prose(rng, n)} {replace_random_words(rng, passage, 1)}" for n in range(12)
    ]
    rows = [
        *enumerate(texts),
        (20, texts[20]),
        (None, passage),
        (3, "a second text of this id"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "key", "digest", "token_ids"
    )
    encoded_df = materialize_as_parquet(
        encode_documents(docs, vocabulary, chunk_bytes, decode=True)
    )
    result = encoded_df.collect()

    expected = [(doc_id, text or "", whole(text)) for doc_id, text in rows]
    actual = [(row.doc_id, row.text, row.token_ids) for row in result]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert decode_documents(encoded_df, vocabulary).collect() == result
    assert (
        next(row for row in result if row.doc_id is None).shared_bytes
        > len(passage) / 2
    )


def test_texts_are_shuffled_only_once(spark, vocabulary, recorded):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        encoded_df = encode_documents(
            spark.read.parquet(f"{recorded}/documents.parquet"), vocabulary
        )
        encoded_df.collect()
    assert "ReusedExchange [key" in get_physical_plan(encoded_df)


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert encode_documents(make_documents_df(spark, []), vocabulary).collect() == []


def test_decode_skips_invalid_ids_and_replaces_invalid_utf8(spark, vocabulary, whole):
    rows = [(None,), ([-1, None, 10**6, *whole("ok")],), (whole("🙂")[:1],)]
    decoded_df = decode_documents(
        spark.createDataFrame(rows, "token_ids array<int>"), vocabulary
    )
    assert [row.text for row in decoded_df.collect()] == ["", "ok", "\ufffd"]


@settings(max_examples=500)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), min_size=1).map("".join),
    st.sets(st.integers(1, 40)),
)
def test_repair_handles_arbitrary_chunk_boundaries(codec, whole, text, split_offsets):
    bounds = [
        0,
        *sorted(offset for offset in split_offsets if offset < len(text)),
        len(text),
    ]
    chunks = [text[start:end].encode() for start, end in zip(bounds, bounds[1:])]
    token_ids = np.concatenate([codec.encode(chunk) for chunk in chunks])
    byte_offsets = np.cumsum([len(chunk) for chunk in chunks])[:-1]

    assert codec.repair(text.encode(), token_ids, byte_offsets).tolist() == whole(text)


def test_encoding_matches_reference_for_full_vocabulary(codec, vocabulary, whole):
    text = "\n".join(token.decode(errors="ignore") for token in vocabulary.tokens)
    assert codec.encode(text.encode()).tolist() == whole(text)


def test_chunk_boundaries_are_shift_invariant():
    passage = prose(random.Random(4), 2000).encode()
    original_bounds, shifted_bounds = chunk_bounds(
        Texts.of([passage, b"seven b" + passage]), 256
    )
    assert len(original_bounds) > 20
    assert [offset + 7 for offset in original_bounds[-15:]] == shifted_bounds[-15:]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(spark, "word_bpe_49k.json")
