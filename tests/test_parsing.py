"""Tests for log line grammars and for timestamp and status code parsing."""

from datetime import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from strayhit.operators.grammars import (
    DEFAULT_GRAMMAR,
    REQUIRED_FIELDS,
    WIDE_GRAMMAR,
    LineGrammar,
)
from strayhit.operators.parsing import (
    ParseOptions,
    extract_fields,
    parse_lines,
    cast_fields,
)
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.made_up import EDGE_CASE_LINES, line

TIME_COLUMNS = (
    "datetime",
    "local_time",
    "offset_minutes",
    "log_date",
    "hour",
    "day_of_week",
)

few_large_examples = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def concat_strategy(*choices: list[str]) -> st.SearchStrategy[str]:
    return st.tuples(*map(st.sampled_from, choices)).map("".join)


DELIMITERS = [
    '] "',
    '" 200 -',
    '" 7',
    " -",
    '"',
    "]",
    "[",
    " ",
    "\n",
    "\r",
    "é",
    "\U0001f600",
    "x",
]
ADVERSARIAL_LINES = st.lists(
    st.sampled_from(DELIMITERS + DELIMITERS[:2] * 2), max_size=9
).map(lambda tokens: "1.2.3.4 - - [" + "".join(tokens))
NEARLY_VALID_TIMES = concat_strategy(
    ["1/", "09/", "28/", "29/", "30/", "31/"],
    ["Jan/", "feb/", "MAR/", "Apr/", "nOv/", "Dec/", "Dez/"],
    ["1900", "1969", "2000", "2024", "2100", "2200"],
    [":0", ":02", ":23", ":9"],
    [":0", ":30", ":59"],
    [":5", ":00", ":59", ":60"],
    ["", " ", " Z", " +0000", " -0330", " +05:45", " -1800", " +17:59", " +1900"],
)


def make_lines_df(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "line_id BIGINT, line STRING")


@pytest.mark.parametrize(
    "grammar", [DEFAULT_GRAMMAR, LineGrammar(DEFAULT_GRAMMAR.pattern)]
)
@few_large_examples
@given(texts=st.lists(ADVERSARIAL_LINES, min_size=200, max_size=200))
def test_field_extraction_is_non_greedy(spark, grammar, texts):
    texts = texts + EDGE_CASE_LINES
    expected = [
        {"line_id": index, **dict(zip(REQUIRED_FIELDS, fields, strict=True))}
        for index, text in enumerate(texts)
        if (fields := brute_force.fields_of(text))
    ]
    fields = extract_fields(make_lines_df(spark, *texts), grammar)
    assert_same_rows(fields.select("line_id", *REQUIRED_FIELDS), expected)


@few_large_examples
@given(texts=st.lists(NEARLY_VALID_TIMES, min_size=200, max_size=200))
def test_timestamp_parsing_matches_reference(spark, texts):
    expected = [brute_force.parse_time(text) for text in texts]
    fields_df = make_lines_df(spark, *texts).selectExpr(
        "line AS datetime", "'200' AS status"
    )
    typed_df = cast_fields(fields_df).select(*TIME_COLUMNS)
    assert_same_rows(typed_df, [row or dict.fromkeys(TIME_COLUMNS) for row in expected])
    entries_df = parse_lines(make_lines_df(spark, *map(line, texts))).select(
        *TIME_COLUMNS
    )
    assert_same_rows(entries_df, [row for row in expected if row])


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Apia"])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsing_is_independent_of_session_time_zone_and_ansi_mode(
    spark, configure, zone, ansi
):
    configure({"spark.sql.session.timeZone": zone, "spark.sql.ansi.enabled": ansi})
    texts = [*EDGE_CASE_LINES, line("30/Dec/2011:12:00:00 +0000")]
    matches = filter(None, map(brute_force.fields_of, texts))
    expected = list(
        filter(None, (brute_force.parse_entry(*fields) for fields in matches))
    )
    assert_same_rows(
        parse_lines(make_lines_df(spark, *texts)).select(*expected[0]), expected
    )


def test_time_features_use_logged_local_time_not_utc(spark):
    (entry,) = collect_rows(
        parse_lines(make_lines_df(spark, line("07/Jan/2024:23:59:59 -0800", "007")))
    )
    assert (entry["hour"], entry["day_of_week"], entry["status"]) == (23, 6, 7)
    assert entry["datetime"] == datetime(2024, 1, 8, 7, 59, 59)


def test_default_offset_applies_only_when_offset_is_missing(spark):
    local_time = "01/Jan/2024:12:00:00"
    lines_df = make_lines_df(
        spark, line(local_time), line(f"{local_time} "), line(f"{local_time} Z")
    )
    entries_df = parse_lines(
        lines_df, ParseOptions(default_offset_minutes=-120)
    ).orderBy("line_id")
    assert [entry["datetime"].hour for entry in collect_rows(entries_df)] == [
        14,
        14,
        12,
    ]


@pytest.mark.parametrize(
    ("bad_line", "reason"),
    [(line("31/Feb/2024:0:0:0"), "bad_time"), (line(status=2**63), "bad_status")],
)
def test_strict_mode_raises_and_reports_invalid_line(spark, bad_line, reason):
    strict_options = ParseOptions(strict=True)
    assert (
        parse_lines(
            make_lines_df(spark, line(), "unmatched", None), strict_options
        ).count()
        == 1
    )
    with pytest.raises(PySparkException, match=f"{reason} in line 1: 10.0.0.1"):
        parse_lines(make_lines_df(spark, line(), bad_line), strict_options).count()


def test_custom_grammar_can_reorder_and_add_fields(spark):
    grammar = LineGrammar(
        r"(\d+)\|([^|]*)\|([^|]*)\|([^|]*)\|(\w+)",
        ("status", "datetime", "request", "ip", "site"),
    )
    lines_df = make_lines_df(
        spark, "404|2/Jan/2024:5:0:0|it's $1 \\|::1|shop and more", line()
    )
    entries_df = parse_lines(lines_df, ParseOptions(grammar))
    actual = entries_df.select("ip", "request", "hour", "status", "site").collect()
    assert actual == [("::1", "it's $1 \\", 5, 404, "shop")]


@pytest.mark.parametrize("grammar", [DEFAULT_GRAMMAR, WIDE_GRAMMAR])
def test_long_line_of_delimiters_is_fully_matched_in_linear_time(spark, grammar):
    request = '] "x" 1 ' * 200_000
    full_line = line(request=request)
    entries_df = parse_lines(
        make_lines_df(spark, full_line, full_line[:-2]), ParseOptions(grammar)
    )
    assert [row["request"] for row in collect_rows(entries_df)] == [request]


def test_rejects_invalid_grammar_and_options():
    with pytest.raises(ValueError, match="status"):
        LineGrammar("(a)(b)(c)", ("ip", "datetime", "request"))
    with pytest.raises(ValueError, match="offset"):
        ParseOptions(default_offset_minutes=19 * 60)
