"""Test chunk token IDs against the tokenizer and sequence packing against naive best-two-fit."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strayhit.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_chunks,
    plan_sequences,
)
from strayhit.llm.queries import PACKING_TOKENIZER_FILE, packed_sequences
from strayhit.llm.tokenizing import extract_mergeable_ranks, tokenize
from strayhit.llm.tokens import TOKEN_ID_DTYPE, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents,
    with_conflicting_columns,
)


def reference_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER_FILE))
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            TOKEN_ID_DTYPE,
        )
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def reference_best_two_fit(lengths, capacity):
    remaining, sequences = sorted(lengths, reverse=True), []
    while remaining:
        sequence = []
        for length in list(remaining):
            if sum(sequence) + length <= capacity:
                sequence.append(length)
                remaining.remove(length)
        swap_capacity = capacity - sum(sequence[:-1])
        if pairs := [
            pair
            for pair in combinations(remaining, 2)
            if sequence[-1] < sum(pair) <= swap_capacity
        ]:
            remaining = sorted([*remaining, sequence.pop()], reverse=True)
            for length in max(pairs, key=lambda pair: (sum(pair), min(pair))):
                sequence.append(length)
                remaining.remove(length)
        sequences.append(sorted(sequence, reverse=True))
    return sequences


def collect_sequence_lengths(rows):
    """Return the chunk lengths per sequence, checking that sequence IDs and offsets are contiguous."""
    chunks_by_sequence = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        chunks_by_sequence[row.sequence_id].append(row)
    for chunks in chunks_by_sequence.values():
        assert [row.offset for row in chunks] == [
            0,
            *accumulate(row.length for row in chunks[:-1]),
        ]
    return [
        [row.length for row in chunks_by_sequence[sequence_id]]
        for sequence_id in range(len(chunks_by_sequence))
    ]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    fragments = [
        *" \n\t\x1c\x85\xa0\u1680\u2009\u2028\u205f\u3000aé1.,ß",
        " ",
        "'s",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(Random(n).choices(fragments, k=n % 40)) for n in range(2_000)),
    ]
    texts.append(" " * 1_100_000 + "x")
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    assert bool(extract_mergeable_ranks(tokenizer)) == (name == PACKING_TOKENIZER_FILE)
    for doc_id, token_bytes in tokenize(
        make_documents(spark, texts), resolve_tokenizer_path(name)
    ).collect():
        expected = tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(token_bytes, TOKEN_ID_DTYPE).tolist() == expected


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 20), max_size=60), st.integers(20, 45))
def test_histogram_plan_matches_best_two_fit(lengths, capacity):
    plan = plan_sequences(Counter(lengths), capacity)
    actual = [
        sorted(pattern.elements(), reverse=True)
        for pattern, repeats in plan
        for _ in range(repeats)
    ]
    assert actual == reference_best_two_fit(lengths, capacity)


def test_pair_swap_saves_a_sequence_and_plan_size_is_bounded():
    assert list(plan_sequences({4: 2, 3: 4}, 10)) == [({4: 1, 3: 2}, 1)] * 2
    large_histogram = {length: 10**12 // length for length in range(1, 2049)}
    assert len(list(plan_sequences(large_histogram, 2048))) < 3 * 2048


def test_edge_case_rows_are_chunked_packed_and_assembled(odd_docs, no_docs):
    path = resolve_tokenizer_path(PACKING_TOKENIZER_FILE)
    packed_df = pack_chunks(
        with_conflicting_columns(chunk_documents(odd_docs, path, 201)), 201
    )
    rows = packed_df.collect()
    expected = list(reference_chunks(EDGE_CASE_ROWS, 201))
    assert Counter(row[:5] for row in rows) == Counter(expected)
    assert collect_sequence_lengths(rows) == reference_best_two_fit(
        [chunk[3] for chunk in expected], 201
    )

    sequences_by_id = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in rows:
        assert (
            sequences_by_id[row.sequence_id]
            .token_ids[4 * row.offset :]
            .startswith(row.token_ids)
        )
        assert row.offset in sequences_by_id[row.sequence_id].offsets
    assert pack_chunks(chunk_documents(no_docs, path)).collect() == []


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_invalid_chunk_lengths(spark, length):
    chunks_df = spark.createDataFrame(
        [(1, 0, length)], "doc_id LONG, piece INT, length LONG"
    )
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_chunks(chunks_df, 10)


def test_query_packs_full_corpus_with_little_padding(spark, corpus_dir, corpus_texts):
    rows = packed_sequences(spark, corpus_dir).collect()
    chunks = reference_chunks(corpus_texts.items(), 2048)
    expected = [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    sequences = collect_sequence_lengths(rows)
    assert sequences == reference_best_two_fit([row.length for row in rows], 2048)
    assert len(sequences) <= 1.03 * sum(map(sum, sequences)) / 2048 + 1
