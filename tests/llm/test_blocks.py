"""Test that each block receives corpus-wide counts for its words at any aggregation depth."""

import re
from collections import Counter

import pyarrow as pa
import pytest

from strayhit.llm import blocks
from strayhit.llm.blocks import Blocks, KeyHashes
from strayhit.llm.words import Words
from tests.llm.corpus import make_documents, get_physical_plan, generate_text


@pytest.mark.parametrize(("fan_out", "n_levels"), [(100, 1), (5, 2), (3, 3)])
def test_global_word_counts_are_exact(spark, monkeypatch, fan_out, n_levels):
    def hash_words(texts):
        return KeyHashes(*[Words.of(texts).hashes] * 2)

    def lookup_word_counts(block, totals):
        words = " ".join(block["text"].to_pylist()).split()
        counts = totals.of(hash_words(block["text"].combine_chunks()).route)
        return pa.table({"word": pa.array(words, pa.string()), "n": counts.astype(int)})

    monkeypatch.setattr(blocks, "MAX_FAN_OUT", fan_out)
    texts = [f"everywhere {generate_text(n % 50, n, letters=3)}" for n in range(300)]
    for input_texts in (texts, ["", "lone", ""]):
        doc_blocks = Blocks.deal(
            make_documents(spark, input_texts), 0, 19 * blocks.BLOCK_BYTES
        )
        counts_df = doc_blocks.apply(
            lookup_word_counts, "word STRING, n LONG", [doc_blocks.count(hash_words, 5)]
        )
        expected = Counter(" ".join(input_texts).split())
        assert Counter(counts_df.collect()) == {
            (word, n): n for word, n in expected.items()
        }
        assert (
            len(re.findall(r"- Exchange \S*\(bucket", get_physical_plan(counts_df)))
            == n_levels
        )
