"""Tests that the backtracking encoder matches merge-based BPE and that decoding round-trips."""

import base64
import os
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm.bpe import SPLIT_PATTERN, Tokenizer, decode_tokens, encode_texts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    keeps_clashing_columns,
    with_clashing_columns,
)
from tests.support import make_df, get_executed_plan

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def _make_encoders(ranks, pattern=SPLIT_PATTERN):
    reference = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return Tokenizer(ranks, pattern), reference.encode_ordinary


@pytest.fixture(scope="module", params=["byte_bpe_50k", "byte_bpe_multi_50k"])
def encoders(request):
    lines = (
        Path(os.environ["TOKENIZER_DIR"], f"{request.param}.tiktoken")
        .read_bytes()
        .splitlines()
    )
    return _make_encoders(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


def _assert_same_ids(encoders, texts):
    tokenizer, reference_encode = encoders
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(reference_encode, texts))
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("ab'stl1.é世🙂  \n\t  \x1c\x85\x00"), max_size=5))
def test_matches_reference_on_unicode_and_whitespace_edge_cases(encoders, texts):
    _assert_same_ids(encoders, texts)


def test_matches_reference_on_long_pieces_and_special_token_literals(encoders):
    texts = [
        "a" * 20_001,
        " " * 5_000 + "x",
        "=-" * 3_000,
        "0123456789" * 500,
        "<|endoftext|>",
    ]
    _assert_same_ids(encoders, texts)


@settings(deadline=None, max_examples=100)
@given(
    st.text("ab", min_size=30, max_size=60),
    st.lists(st.text("ab "), max_size=4),
    st.randoms(),
)
def test_matches_reference_on_vocabularies_that_require_backtracking(
    sample, texts, rng
):
    ranks = dict(BYTE_RANKS)
    for _ in range(10):
        vocab = list(ranks)
        ids = _make_encoders(ranks, ".+")[1](sample)
        if len(ids) > 1:
            index = rng.randrange(len(ids) - 1)
            ranks.setdefault(vocab[ids[index]] + vocab[ids[index + 1]], len(ranks))
    _assert_same_ids(_make_encoders(ranks, ".+"), [sample, *texts])


def test_edge_case_rows_round_trip_without_shuffle(spark, encoders):
    tokenizer, reference_encode = encoders
    docs = with_clashing_columns(
        make_df(spark, "token_ids bigint, text string", EDGE_CASE_ROWS)
    )
    result = decode_tokens(encode_texts(docs, tokenizer), tokenizer)
    rows = result.collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and keeps_clashing_columns(rows)
    for row in rows:
        assert (row.token_ids, row.decoded) == (
            reference_encode(row.text or ""),
            (row.text or "").encode(),
        )
    assert "Exchange" not in get_executed_plan(result)
    assert encode_texts(documents(spark, []), tokenizer).collect() == []


def test_invalid_token_lists_decode_to_null():
    ids = pa.array(
        [[104, 105], None, [], [104, None], [256], [-1], [195]], pa.list_(pa.int32())
    )
    decoded = Tokenizer(BYTE_RANKS).decode(ids).to_pylist()
    assert decoded == [b"hi", None, b"", None, None, None, b"\xc3"]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer({b"a": 0})
