"""Test that BPE encoding matches tiktoken and that decoding restores the input."""

import base64
from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from strayhit.llm.bpe import SPLIT_PATTERN, Vocabulary, decode_tokens, encode_texts
from strayhit.llm.perfect_hash import PerfectHash
from strayhit.llm.queries import BPE_RANKS_FILE, bpe_round_trip
from strayhit.llm.tokens import TOKEN_ID_DTYPE, EncodingCache, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def ranks():
    pairs = map(
        bytes.split,
        Path(resolve_tokenizer_path(BPE_RANKS_FILE)).read_bytes().splitlines(),
    )
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(resolve_tokenizer_path(BPE_RANKS_FILE))


@pytest.fixture(scope="module")
def expected_ids(ranks):
    reference_encoding = tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(
        reference_encoding.encode_ordinary(text or ""), TOKEN_ID_DTYPE
    ).tobytes()


@pytest.fixture(scope="module")
def memo(spark):
    return EncodingCache(spark)


@pytest.mark.parametrize("n", [1, 2, 7, 5_000])
def test_hash_is_perfect_and_minimal(n):
    keys = np.random.default_rng(n).integers(2**64, size=n, dtype=np.uint64)
    assert sorted(PerfectHash.build(keys).slots(keys)) == list(range(n))


def test_lookup_finds_all_tokens_and_flags_unknown_ones(vocabulary, ranks):
    unknown_tokens = [b"no such token", b"\xff" * 40]
    ids, is_missing = vocabulary.look_up(
        pa.array([*ranks, *unknown_tokens], pa.binary())
    )
    assert ids[: len(ranks)].tolist() == list(ranks.values())
    assert is_missing.to_pylist() == [False] * len(ranks) + [True] * len(unknown_tokens)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.text() | st.text(" \n\t\xa0\x1c'aelst1."), min_size=1, max_size=4))
def test_arbitrary_text_matches_tiktoken_and_round_trips(
    vocabulary, expected_ids, memo, texts
):
    encoded = vocabulary.encode(pa.array(texts), memo)
    assert encoded.to_pylist() == list(map(expected_ids, texts))
    assert vocabulary.decode(encoded).to_pylist() == [text.encode() for text in texts]


def test_unicode_splitting_matches_tiktoken(vocabulary, expected_ids, memo):
    code_points = [code for code in range(0x12000) if not 0xD800 <= code < 0xE000]
    texts = [f" {chr(code)}'s" for code in [*code_points, *range(0x12000, 0x34000, 7)]]
    assert vocabulary.encode(pa.array(texts), memo).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_edge_case_rows_round_trip(odd_docs, no_docs, vocabulary, expected_ids):
    encoded_df = encode_texts(odd_docs, vocabulary, keep=odd_docs.columns)
    rows = decode_tokens(encoded_df, vocabulary, keep=encoded_df.columns).collect()
    assert Counter(row[:4] for row in rows) == Counter(EDGE_CASE_ROWS)
    for row in rows:
        assert row.token_ids == expected_ids(row.text) and row.n_tokens * 4 == len(
            row.token_ids
        )
        assert row.decoded == (row.text or "").encode() and row["a.b"] == "a.b"
    assert decode_tokens(encode_texts(no_docs, vocabulary), vocabulary).collect() == []


def test_rejects_invalid_vocabulary_and_token_ids(vocabulary):
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
    with pytest.raises(IndexError):
        vocabulary.decode(pa.array([b"\xff\xff\xff\x00"]))


def test_query_returns_checksums_for_every_document(
    spark, corpus_dir, corpus_texts, expected_ids
):
    expected = {
        (
            doc_id,
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in corpus_texts.items()
        for ids in [expected_ids(text)]
    }
    assert set(bpe_round_trip(spark, corpus_dir).collect()) == expected
