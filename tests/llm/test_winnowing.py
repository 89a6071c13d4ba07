"""Winnowing selects each window's rightmost minimum hash, so it detects every match of the guaranteed length."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strayhit.llm import winnowing
from strayhit.llm.hashing import RollingHash
from strayhit.llm.winnowing import (
    ENTRY_DTYPE,
    Winnowing,
    fingerprint_entries,
    fingerprint_texts,
)
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text


def reference_fingerprints(text, ngram_size, window_size):
    ngrams = [
        text[i : i + ngram_size] for i in range(max(len(text) - ngram_size + 1, 1))
    ]
    encoded_ngrams = (
        np.array([ord(char) + 1 for char in ngram], np.uint64) for ngram in ngrams
    )
    hashes = [
        int(RollingHash(codes).everywhere(len(codes))[0]) for codes in encoded_ngrams
    ]
    windows = (
        range(len(hashes))[i : i + window_size]
        for i in range(max(len(hashes) - window_size + 1, 1))
    )
    selected_positions = {
        min(positions, key=lambda pos: (hashes[pos], -pos)) for positions in windows
    }
    return [(hashes[pos], pos) for pos in sorted(selected_positions)]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.text("ab\x00🙂", min_size=1, max_size=80), st.integers(1, 5), st.integers(1, 9)
)
def test_entries_are_rightmost_window_minima(text, ngram_size, window_size):
    assert Winnowing(ngram_size, window_size).entries(
        text
    ).tolist() == reference_fingerprints(text, ngram_size, window_size)


def test_chunked_hashing_matches_reference(monkeypatch):
    text = generate_text(200) + "a" * 300
    monkeypatch.setattr(winnowing, "_WINDOWS_PER_STEP", 7)
    assert Winnowing().entries(text).tolist() == reference_fingerprints(text, 20, 45)


@pytest.mark.parametrize("seed", range(40))
def test_locates_match_of_guaranteed_length(seed):
    passage = generate_text(30, seed)[:64]
    starts = Random(seed).sample(range(300), 2)
    a, b = (
        dict(
            Winnowing()
            .entries(
                generate_text(99, -start)[:start]
                + passage
                + generate_text(9, start + 0.5)
            )
            .tolist()
        )
        for start in starts
    )
    assert starts[0] - starts[1] in {a[key] - b[key] for key in a.keys() & b.keys()}


def test_similarity_reflects_text_overlap(spark):
    text = generate_text(2_000, 1)
    other_text = generate_text(2_000, 2)
    versions = [text, text[:6_000] + other_text[:6_000], other_text, None]
    pairs = [(doc_id, text, old_text) for doc_id, old_text in enumerate(versions)] + [
        (9, "", None)
    ]
    pairs_df = spark.createDataFrame(pairs, ["doc_id", "text", "old"])
    results = sorted(fingerprint_texts(pairs_df, compare_with=["old"]).collect())
    assert [row.old_likeness for row in results] == pytest.approx(
        [1, 1 / 3, 0, 0, 1], abs=0.05
    )
    assert (
        results[0].fingerprint == results[0].old_fingerprint == results[2].fingerprint
    )


def test_fingerprints_and_decodes_edge_case_rows(odd_docs, no_docs):
    fingerprints_df = fingerprint_texts(odd_docs, keep=odd_docs.columns)
    rows = fingerprints_df.withColumn("entries", fingerprint_entries()).collect()
    assert Counter(row[:4] for row in rows) == Counter(EDGE_CASE_ROWS)
    for row in rows:
        expected = Winnowing().entries(row.text or "").tolist()
        assert np.frombuffer(row.fingerprint, ENTRY_DTYPE).tolist() == expected
        assert [
            (int(entry.hash, 16), entry.position) for entry in row.entries
        ] == expected
        assert bool(expected) == bool(row.text)
    assert fingerprint_texts(no_docs).collect() == []
