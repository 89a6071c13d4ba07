"""Anchor-based matching finds the same duplicate windows as a brute-force count."""

import re
from collections import Counter
from random import Random

import duckdb
import pytest

from strayhit.llm.columns import WHITESPACE_CHARS, WORD_PATTERN
from strayhit.llm.queries import REPEATED_PASSAGES_SQL, repeated_passages
from strayhit.llm.substrings import difference_cover, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SCHEMA,
    make_documents,
    get_physical_plan,
    generate_text,
)


def reference_remove_duplicate_substrings(texts, window=35):
    """Yield the deduplicated text, word count and removed word count for each text."""

    def get_windows(text):
        words = re.findall(WORD_PATTERN, text or "")
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    window_counts = Counter(ngram for text in texts for ngram in get_windows(text))
    for text in texts:
        starts = [
            i for i, ngram in enumerate(get_windows(text)) if window_counts[ngram] > 1
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window)
        }
        prefix, *words = re.split(
            f"(?<![^{WHITESPACE_CHARS}])(?={WORD_PATTERN[:-1]})", text or ""
        )
        deduped_text = prefix + "".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        yield None if text is None else deduped_text, len(words), len(removed_indices)


def collect_results(deduped_df):
    return [
        (row.text, row.n_words, row.n_removed) for row in sorted(deduped_df.collect())
    ]


@pytest.mark.parametrize("period", [1, 2, 7, 13, 21, 33, 50, 99, 1_000])
def test_difference_cover_generates_all_residues(period):
    cover = difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(cover) <= 2 * period**0.5 + 1


def test_removes_only_full_window_matches_at_every_alignment(spark):
    texts = [
        f"{generate_text(shift, (side, a, b, n), 9)} {generate_text(n, (a, b, n))} {f'end{side} ' * (b % 3)}"
        for a in range(21)
        for b in range(21)
        for n in (34, 35)
        for side, shift in enumerate((a, b))
    ]
    results = collect_results(remove_repeated_passages(make_documents(spark, texts)))
    assert [n_removed for _, _, n_removed in results] == [0, 0, 35, 35] * 21 * 21
    assert results == list(reference_remove_duplicate_substrings(texts))


@pytest.mark.parametrize(
    ("window", "period", "fan_out"), [(1, 1, 99), (9, 7, 99), (13, 13, 4)]
)
def test_removes_overlapping_duplicates_with_small_vocabulary(
    spark, monkeypatch, window, period, fan_out
):
    monkeypatch.setattr("strayhit.llm.blocks.MAX_FAN_OUT", fan_out)
    words = [" a", "\n b", "\tb"]
    texts = [
        "".join(Random(n).choices(words, k=n % 70)) + " " * (n % 2) for n in range(99)
    ]
    deduped_df = remove_repeated_passages(make_documents(spark, texts), window, period)
    assert collect_results(deduped_df) == list(
        reference_remove_duplicate_substrings(texts, window)
    )


def test_edge_case_rows_preserve_other_columns(odd_docs, no_docs):
    rows = remove_repeated_passages(
        odd_docs.selectExpr("*", "map(1, 2) AS nested")
    ).collect()
    expected = zip(
        EDGE_CASE_ROWS,
        reference_remove_duplicate_substrings([row[1] for row in EDGE_CASE_ROWS]),
        strict=True,
    )
    assert Counter(
        (r.doc_id, r.lang, r.text, r.n_words, r.n_removed) for r in rows
    ) == Counter((row[0], row[2], *result) for row, result in expected)
    assert all(
        row[name] == name for row in rows for name in ("block", "a`b", "_carried0")
    )
    assert remove_repeated_passages(no_docs).collect() == []


def test_duplicate_rows_do_not_skew_block_sizes(spark, fullest_blocks):
    repeated_rows = [
        (None, f" {generate_text(50)} "),
        (1, generate_text(34, "short")),
        (2, None),
        (3, generate_text(35, "alone")),
    ]
    rows = repeated_rows * 200 + [
        (4, f"{generate_text(9, 4)} {generate_text(40)}"),
        (5, generate_text(60, 5)),
    ]
    docs_df = spark.createDataFrame([(*row, "en", None) for row in rows], SCHEMA)
    deduped_rows = remove_repeated_passages(
        docs_df.selectExpr("*", "map(1, 2) AS row")
    ).collect()
    expected = zip(
        rows,
        reference_remove_duplicate_substrings([text for _, text in rows]),
        strict=True,
    )
    assert Counter(
        (r.doc_id, r.text, r.n_words, r.n_removed) for r in deduped_rows
    ) == Counter((row[0], *result) for row, result in expected)
    assert (
        all((r.lang, r.row) == ("en", {1: 2}) for r in deduped_rows)
        and max(fullest_blocks) < 10
    )


def test_texts_are_shuffled_once(spark, corpus_dir):
    deduped_df = remove_repeated_passages(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
    )
    deduped_df.collect()
    assert len(re.findall(r"- Exchange \S*\(block", get_physical_plan(deduped_df))) == 1


def test_query_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(REPEATED_PASSAGES_SQL).fetchall()
    assert any(n_removed for _, _, n_removed, _ in expected)
    assert sorted(repeated_passages(spark, corpus_dir).collect()) == sorted(expected)
