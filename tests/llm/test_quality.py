"""Test that quality signal counts are exact and thresholds adapt to each language and source."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from strayhit.llm import quantiles
from strayhit.llm.columns import WORD_PATTERN
from strayhit.llm.quality import (
    COUNT_COLUMNS,
    count_signals,
    drop_low_quality,
    evaluate_quality,
    sketch_signals,
)
from strayhit.llm.queries import quality_verdicts
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    SCHEMA,
    make_documents,
    get_physical_plan,
    generate_text,
)


def reference_counts(text):
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def collect_counts(quality_df):
    return Counter(quality_df.select("doc_id", *COUNT_COLUMNS, "base_failed").collect())


def add_hashtags(text):
    return re.sub(r"(\w+ \w+) ", r"#\1 ", text)


def test_counts_match_reference_implementation(spark, odd_docs, no_docs):
    expected = Counter(
        (doc_id, *reference_counts(text)) for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert collect_counts(evaluate_quality(odd_docs)) == expected
    assert evaluate_quality(no_docs).collect() == []

    texts = [
        "".join(Random(n).choices(["a ", "#\t", "a\n", "\r\n"], k=n))
        for n in range(120)
    ]
    texts += [
        f"{generate_text(9)} {generate_text(n, n)} {generate_text(9)}" for n in (41, 42)
    ]
    assert [reference_counts(text)[-1] for text in texts[-2:]] == [True, False]
    expected = Counter(
        (doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)
    )
    assert collect_counts(evaluate_quality(make_documents(spark, texts))) == expected


def test_merged_quantile_sketches_are_within_error_bound(spark):
    values = np.random.default_rng(0).lognormal(0, 2, 3_000)
    rows = [(0, i % 3, value) for i, value in enumerate(values.tolist())]
    sketches = quantiles.build_quantile_sketch(
        spark.createDataFrame(rows, ["k", "part", "v"]), ["k", "part"], "v"
    )
    probabilities = {"low": 0.01, "middle": 0.5, "top": 1.0}
    (merged,) = quantiles.estimate_quantiles(sketches, ["k"], probabilities).collect()
    exact = np.quantile(values, list(probabilities.values()), method="lower")
    assert merged.n == 3_000 and merged[2:] == pytest.approx(
        exact, rel=quantiles.RELATIVE_ERROR
    )


@pytest.mark.usefixtures("any_size")
def test_thresholds_adapt_to_language_and_source(spark):
    baseline_rows = [(generate_text(60, n), "en", "news") for n in range(200)]
    baseline_rows += [
        (add_hashtags(generate_text(60, n)), "en", "forum") for n in range(50)
    ]
    baseline_rows += [(generate_text(60, n, letters=12), "fi", None) for n in range(50)]
    long_words = generate_text(60, letters=12)
    cases = {
        (add_hashtags(generate_text(60)), "en", "forum"): [],
        (add_hashtags(generate_text(60)), "en", "news"): ["symbols"],
        (long_words, "en", "news"): ["word_length"],
        (long_words, "fi", None): [],
        (long_words, "fi", "rare source"): [],
        (long_words, "rare language", "news"): ["word_length"],
        (generate_text(60), "fi", None): ["word_length"],
        (generate_text(60).upper(), "en", "news"): ["capitals"],
        (re.sub(r"(\w+)", r"\1 \1 \1", generate_text(20)), "en", "news"): [
            "doubled_words"
        ],
    }
    docs = spark.createDataFrame(
        [(i, *row) for i, row in enumerate([*cases, *baseline_rows])], SCHEMA
    )
    results = sorted(evaluate_quality(docs).collect())
    assert [row.out_of_range for row in results] == [
        *cases.values(),
        *[[]] * len(baseline_rows),
    ]
    assert all(row.kept == (not row.out_of_range) for row in results)


def test_historical_sketches_set_thresholds_for_new_batch(spark):
    historical_sketches = sketch_signals(
        count_signals(make_documents(spark, [generate_text(40, n) for n in range(60)]))
    )
    batch_df = make_documents(
        spark, [add_hashtags(generate_text(40, n)) for n in range(5)]
    )
    assert all(row.kept for row in evaluate_quality(batch_df).collect())
    assert not any(
        row.kept
        for row in evaluate_quality(batch_df, earlier=historical_sketches).collect()
    )


def test_drop_low_quality_keeps_clean_rows_unchanged(odd_docs, no_docs):
    rows = drop_low_quality(odd_docs).collect()
    assert Counter(row[:4] for row in rows) == Counter(EDGE_CASE_ROWS[8:])
    assert all(list(row[4:]) == CONFLICTING_COLUMNS for row in rows)
    assert drop_low_quality(no_docs).collect() == []


def test_query_matches_reference_counts_and_labels(spark, corpus_dir, corpus_texts):
    quality_df = quality_verdicts(spark, corpus_dir)
    assert collect_counts(quality_df) == Counter(
        (doc_id, *reference_counts(text)) for doc_id, text in corpus_texts.items()
    )
    labeled_df = quality_df.join(
        spark.read.parquet(f"{corpus_dir}/labels.parquet"), "doc_id"
    )
    matches_label = [
        row.kept == row.quality for row in labeled_df.where("NOT base_failed").collect()
    ]
    assert np.mean(matches_label) > 0.95


def test_count_signals_uses_no_python_udf_or_shuffle(spark, corpus_dir):
    plan = get_physical_plan(
        count_signals(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    )
    assert not re.search("Python|Arrow|Exchange", plan)
