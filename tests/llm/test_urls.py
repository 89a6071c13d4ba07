"""Tests for URL rule matching and boosted-tree classification of held-out URLs.

All URLs here are synthetic.
"""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from strayhit.llm.boosting import BoostingParams, fit_matrix, fit_table
from strayhit.llm.queries import URL_RULES, url_verdicts
from strayhit.llm.urls import UrlModel, UrlRule, filter_urls
from tests.llm.corpus import get_physical_plan, generate_text, with_conflicting_columns

SCHEMA = "page_id LONG, url STRING, blocked BOOLEAN"
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "http://",
    "http://a.com",
    "http://a.com?x=/en/",
    "http://com/",
    "http://telecom/",
    "HTTP://WWW.Example.COM/en/x#y",
    "http://www.example.com/EN/",
    "http://m.www.example.com/en/?a",
    "http://awww.example.com/en/",
    "http://myexample.com/en/",
    "http://example.com:80/en/",
    "a?b=ftp://É.İ.net/es/\n://c.com/",
    "http://x.net/fr",
    "http://x.net/fr/" + "é🙂/" * 30_000,
]


def reference_verdict(url):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    host_rules = [rule for rule in URL_RULES if f".{host}".endswith(f".{rule.host}")]
    matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
    rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
    return host, path, rule and rule.name, rule and rule.verdict


def count_rule_verdicts(rows):
    assert {row.verdict for row in rows} <= {"allow", "block"}
    return Counter((*row[:4], row.rule and row.verdict) for row in rows)


def make_labelled_urls(page_ids):
    """Yield labelled URLs, half of them blocked for a random hex host, many query parameters or the suffix alone."""
    for page_id in page_ids:
        rng = Random(page_id)
        domain = generate_text(1, page_id)
        path = generate_text(2, -page_id).replace(" ", "/")
        suffix = "org"
        if page_id % 6 == 0:
            domain = f"{rng.getrandbits(64):x}"
        elif page_id % 6 == 2:
            path += "?" + "&".join(f"{key}={rng.randrange(99)}" for key in "abcde")
        else:
            suffix = "zzz" if page_id % 6 == 4 else rng.choice(["org", "edu", "net"])
        yield page_id, f"https://{domain}.{suffix}/{path}", page_id % 2 == 0


def test_sql_and_in_memory_training_produce_same_predictions(spark):
    matrix = np.random.default_rng(0).integers(0, 5, (600, 3)).astype(float)
    labels = (matrix[:, 0] > 1) ^ (matrix[:, 2] > 2)
    train_df = spark.createDataFrame(
        zip(*matrix.T.tolist(), labels.tolist(), strict=True), [*"abcy"]
    )
    params = BoostingParams(n_trees=3, depth=2, learning_rate=0.5)
    expected = fit_matrix(matrix, labels, params).log_odds(matrix)
    sql = fit_table(train_df, [*"abc"], "y", params).log_odds_sql([*"abc"])
    assert [row[0] for row in train_df.selectExpr(sql).collect()] == pytest.approx(
        expected
    )
    assert ((expected > 0) == labels).all()


@pytest.mark.usefixtures("any_size")
def test_classifies_held_out_urls_by_lexical_features_and_suffix(spark):
    model = UrlModel.fit(spark.createDataFrame(make_labelled_urls(range(600)), SCHEMA))
    verdicts_df = filter_urls(
        spark.createDataFrame(make_labelled_urls(range(600, 900)), SCHEMA), [], model
    )
    is_correct = [
        (row.verdict == "block") == (row.page_id % 2 == 0)
        for row in verdicts_df.collect()
    ]
    assert np.mean(is_correct) > 0.97
    assert not re.search("Python|Arrow", get_physical_plan(verdicts_df))


def test_applies_rules_to_edge_case_urls(spark):
    rows = [(page_id, url, None) for page_id, url in enumerate(EDGE_CASE_URLS)] * 2 + [
        (None, None, None)
    ]
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    baseline_model = UrlModel.fit(pages_df)
    verdict_rows = filter_urls(pages_df, URL_RULES, baseline_model).collect()
    assert count_rule_verdicts(verdict_rows) == Counter(
        (page_id, *reference_verdict(url)) for page_id, url, _ in rows
    )
    assert {row[-2:] for row in verdict_rows if not row.rule} == {("allow", 0.5)}
    assert filter_urls(pages_df.limit(0), URL_RULES, baseline_model).collect() == []

    tied_rules = [UrlRule("block", "com", "/"), UrlRule("allow", "com", "/")]
    assert (
        filter_urls(pages_df.where("page_id = 6"), tied_rules, baseline_model)
        .first()
        .verdict
        == "block"
    )


def test_query_returns_verdict_for_every_page(spark, corpus_dir):
    pages = (
        spark.read.parquet(f"{corpus_dir}/pages.parquet")
        .select("page_id", "url")
        .collect()
    )
    expected = Counter((page_id, *reference_verdict(url)) for page_id, url in pages)
    assert count_rule_verdicts(url_verdicts(spark, corpus_dir).collect()) == expected
