"""Test that base PII spans match their regex rules exactly and the model detects what they miss.

All addresses, numbers and secrets in this module are synthetic test data.
"""

import re
import time
from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import pytest

from strayhit.llm.pii import (
    BASE_KINDS,
    PiiDetector,
    find_pii,
    redact_pii,
    synthetic_examples,
)
from strayhit.llm.pii.features import extract_features
from strayhit.llm.pii.spans import find_candidate_spans
from strayhit.llm.queries import pii_spans
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents,
    get_physical_plan,
    generate_text,
)

SAMPLE_HASH = "9f2c41d07be85a3c6d10f4e7a2b98c5d3e6f7a10"


def is_luhn_valid(digits):
    values = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value - 9 * (value > 9) for value in values) % 10 == 0


BASE_RULES = (
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text, _: True),
    (r"[0-9]+(\.[0-9]+){3}", lambda text, _: max(map(int, text.split("."))) <= 255),
    (
        r"[0-9]([ -]?[0-9])+",
        lambda _, digits: 14 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 10 <= len(digits) <= 15),
)


def plain_base_spans(text):
    matches = (
        (match.start(), kind, match.end())
        for kind, (pattern, is_valid) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    )
    return [(BASE_KINDS[kind], start, end) for start, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def detector(spark):
    return PiiDetector.fit(synthetic_examples(spark))


def test_base_spans_match_reference_patterns(detector):
    fragments = [
        *"@@..- +(\né🙂a",
        "b.c",
        "1.2",
        "0255",
        "256",
        "4242",
        "42424242",
        "+49 30",
    ]
    texts = ["".join(Random(n).choices(fragments, k=n % 50)) for n in range(6_000)]
    expected = list(map(plain_base_spans, texts))
    kind_counts = Counter(kind for spans in expected for kind, _, _ in spans)
    assert all(kind_counts[kind] > 20 for kind in BASE_KINDS)
    assert [
        [span[:3] for span in spans if span.is_base] for spans in detector.find(texts)
    ] == expected


def test_precision_recall_and_calibration_on_held_out_examples(spark, detector):
    cases = [
        (extract_features(text, span), span in spans, detector.thresholds[span.kind])
        for text, spans in synthetic_examples(spark, 3_000, seed=7).collect()
        for span in set(find_candidate_spans(text, 0, len(text)))
    ]
    features, labels, thresholds = map(np.array, zip(*cases, strict=True))
    probability = detector.probability(features)
    predictions = probability >= thresholds
    assert labels[predictions].mean() > 0.9 and predictions[labels].mean() > 0.96
    is_uncertain = (probability > 0.1) & (probability < 0.9)
    assert labels[is_uncertain].mean() == pytest.approx(
        probability[is_uncertain].mean(), abs=0.1
    )


def test_redaction_depends_on_format_and_context(spark, detector):
    expected_redactions = {
        "🙂 Write to jo.ex@mail.example.com, or 10.1.2.3.": "🙂 Write to <EMAIL>, or <IP>.",
        "Ask jo [at] example [dot] org about it": "Ask <EMAIL> about it",
        "Von müller@example.de gesendet": "Von <EMAIL> gesendet",
        "We are on (212) 555-0147 all day": "We are on <PHONE> all day",
        "Please call 2125550147 today": "Please call <PHONE> today",
        "so +1 (826) 555-0181 190.137.223.204 too": "so <PHONE> <IP> too",
        "both 4242424242424242 4000056655665556 work": "both <CARD> <CARD> work",
        "His SSN is 078-05-1120.": "His SSN is <SSN>.",
        "Pay to DE89370400440532013000 now": "Pay to <IBAN> now",
        "from 2001:db8::8a2e:370:7334 again": "from <IP> again",
        f'api_token = "{SAMPLE_HASH}"': 'api_token = "<SECRET>"',
    }
    non_pii_texts = [
        f"Fixed in commit {SAMPLE_HASH} last week",
        "Your order 2125550147 has shipped",
        "tracking number 1234567812345678 is late",
        "It began at 12:30:45 on 01/02/2024",
        "Note: nothing happened; see https://example.org/news/2024",
        "pi is about 3.141592653589790 here",
        generate_text(500),
    ]
    rows = sorted(
        redact_pii(
            make_documents(spark, [*expected_redactions, *non_pii_texts]), detector
        ).collect()
    )
    assert [row.text for row in rows] == [*expected_redactions.values(), *non_pii_texts]
    assert [row.n_redactions for row in rows] == [row.text.count("<") for row in rows]


@pytest.mark.parametrize(
    "unit", ["a", "1", "a.", "a@", "1.", "-", "a:", "+1 ", "a dot "]
)
def test_long_repetitive_input_takes_linear_time(detector, unit):
    start_time = time.process_time()
    detector.find([f"{unit * 100_000} 1.2.3.{'9' * 5_000} @"])
    assert time.process_time() - start_time < 20


def test_edge_case_rows_are_unchanged(odd_docs, no_docs, detector):
    rows = redact_pii(odd_docs, detector).collect()
    assert Counter(map(tuple, rows)) == Counter(
        (*row, *CONFLICTING_COLUMNS, 0) for row in EDGE_CASE_ROWS
    )
    detections = find_pii(odd_docs, detector, keep=odd_docs.columns).collect()
    assert [row.spans for row in detections] == [[]] * len(EDGE_CASE_ROWS)
    assert (
        redact_pii(no_docs, detector).collect()
        == find_pii(no_docs, detector).collect()
        == []
    )


def test_fit_requires_positive_and_negative_examples(spark):
    with pytest.raises(ValueError, match="both true and false"):
        PiiDetector.fit(synthetic_examples(spark, 0))


def test_query_returns_base_and_model_spans(spark, corpus_dir, corpus_texts):
    rows = pii_spans(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(corpus_texts) and any(
        r.spans for r in rows
    )
    for row in rows:
        base_spans = plain_base_spans(text := corpus_texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in base_spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in base_spans) for kind in BASE_KINDS
        )
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert bool(row.spans) == bool(
            base_spans or re.search("[0-9]{13}|(?i:token) =", text)
        )


def test_example_generation_and_detection_run_in_separate_stages(spark, detector):
    plan = get_physical_plan(find_pii(synthetic_examples(spark, 10), detector, keep=[]))
    assert re.findall("MapInArrow|Exchange", plan) == [
        "MapInArrow",
        "Exchange",
        "MapInArrow",
    ]
