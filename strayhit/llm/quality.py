"""Quality filters with adaptive thresholds per language and source, using only built-in SQL.

Fixed cutoffs only suit one kind of text: German words are longer than English ones, and forum posts
have more symbols than news articles. Each signal therefore gets a quantile sketch per language and
source, and a document is rejected if it is an outlier within its group. The thresholds are
interquartile range (IQR) fences rather than percentiles, so a clean group loses no documents.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from strayhit.llm import quantiles
from strayhit.llm.columns import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    pack_row_struct,
    column,
    let_binding,
    clean_text_column,
)
from strayhit.operators.frames import aggregate, evaluate_once
from strayhit.operators.joins import lookup_join
from strayhit.storage import checkpoint, checkpoint_with_metrics

GROUP_COLUMNS = ("lang", "source")
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two counts that is flagged when too high or, if `two_sided`, also when too low.

    `min_spread` is a lower bound on the IQR. It applies when the observed IQR is narrower, as it is
    for a ratio that is zero in most documents.
    """

    name: str
    count: str
    per: str
    min_spread: float
    two_sided: bool = False

    @property
    def sql(self) -> str:
        """SQL expression for the ratio, which is 0 when both counts are 0."""
        return f"({self.count} / greatest({self.per}, 1))"


QUALITY_SIGNALS = (
    QualitySignal(
        "word_length", "word_chars", "n_words", min_spread=0.6, two_sided=True
    ),
    QualitySignal("symbols", "n_symbols", "n_words", min_spread=0.03),
    QualitySignal("capitals", "n_capitals", "word_chars", min_spread=0.06),
    QualitySignal("non_letters", "n_non_letters", "word_chars", min_spread=0.08),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", min_spread=0.15),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", min_spread=0.08),
    QualitySignal("doubled_words", "n_doubled_words", "n_words", min_spread=0.08),
)


@dataclass(frozen=True)
class QualityRules:
    """Quality filter settings. Each signal must be within `tolerance` IQRs of its group's quartiles.

    A group with fewer than `min_group` documents falls back to its language's quartiles, or to the
    corpus quartiles if the language is also too small. In any group, a document fails the base rule
    if it has fewer than `min_words` words, or more than `max_repeat_percent` of them in repeated
    windows.
    """

    signals: tuple[QualitySignal, ...] = QUALITY_SIGNALS
    tolerance: float = 4.0
    min_group: int = 50
    min_words: int = 20
    max_repeat_percent: int = 30


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Return a quality result for each input row of `doc_id`, `text`, `lang` and `source`.

    The output has `doc_id`, the `COUNT_COLUMNS` from `count_signals`, `base_failed`, `kept`,
    `out_of_range` (the names of the failing signals), the group columns, and `text_hash`. `earlier`
    holds `sketch_signals` output from previous batches, merged in before thresholds are computed.

    Null or empty text has no words and fails the base rule. Long text is not truncated. A null
    language or source is treated as a regular group. Thresholds are inclusive. Duplicate rows are
    each counted and get the same result, ids may be null, other columns are ignored, and empty
    input gives empty output.
    """
    counts = checkpoint(count_signals(docs))
    sketches = sketch_signals(counts, rules)
    if earlier is not None:
        sketches = sketches.unionByName(earlier)
    group_thresholds = checkpoint_with_metrics(thresholds(checkpoint(sketches), rules))
    range_checks = ", ".join(
        f"if({s.sql} BETWEEN low_{s.name} AND high_{s.name}, NULL, '{s.name}')"
        for s in rules.signals
    )
    too_repetitive = f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    evaluated = lookup_join(counts, group_thresholds, GROUP_COLUMNS).selectExpr(
        "*",
        f"n_words < {rules.min_words} OR {too_repetitive} AS base_failed",
        f"array_compact(array({range_checks})) AS out_of_range",
    )
    kept_expr = "NOT base_failed AND size(out_of_range) = 0 AS kept"
    return evaluated.selectExpr(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        kept_expr,
        "out_of_range",
        *GROUP_COLUMNS,
        "text_hash",
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all columns unchanged."""
    join_keys = ["doc_id", *GROUP_COLUMNS, "text_hash"]
    rejected = checkpoint_with_metrics(
        evaluate_quality(docs, rules).where("NOT kept").select(*join_keys).distinct()
    )
    keyed_docs = docs.select(*_identity_columns(), pack_row_struct(docs))
    return lookup_join(keyed_docs, rejected, join_keys, "left_anti").select("row.*")


def count_signals(docs: DataFrame) -> DataFrame:
    """Compute the raw counts for the quality signals, in a single pass without a shuffle.

    Words are delimited by ASCII whitespace, and `word_chars` counts their code points. `n_symbols`
    counts the characters `#*$%&|<>`. `n_lines` counts lines containing a word, and `n_dup_lines`
    those that duplicate an earlier line. `n_repeat_words` counts words in an eight-word window that
    occurs more than once in the text, and `n_doubled_words` counts words equal to the previous word.
    """
    tokenized = docs.select(
        *_identity_columns(), clean_text_column("text").alias("text")
    )
    tokenized = evaluate_once(
        tokenized, "words", f"regexp_extract_all(text, r'{WORD_PATTERN}', 0)"
    )
    tokenized = evaluate_once(
        tokenized,
        "lines",
        rf"filter(split(text, '\n'), l -> l RLIKE r'{WORD_PATTERN}')",
    )
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
        "n_capitals": r"regexp_count(text, r'\p{Lu}')",
        "n_non_letters": rf"regexp_count(text, r'[^a-z{WHITESPACE_CHARS}\p{{L}}\p{{M}}]')",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_doubled_words": "size(filter(words, (word, i) -> word = get(words, i - 1)))",
        "n_repeat_words": _count_repeated_words_sql("words"),
    }
    return tokenized.selectExpr(
        "doc_id",
        *GROUP_COLUMNS,
        "text_hash",
        *(f"bigint({sql}) AS {name}" for name, sql in count_exprs.items()),
    )


def sketch_signals(
    counts: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build a quantile sketch per group and signal from `count_signals` output. Save it to merge later."""
    map_entries = ", ".join(
        f"'{signal.name}', {signal.sql}" for signal in rules.signals
    )
    unpivoted = counts.selectExpr(
        *GROUP_COLUMNS, f"explode(map({map_entries})) AS (signal, value)"
    )
    return quantiles.build_quantile_sketch(
        unpivoted, [*GROUP_COLUMNS, "signal"], "value"
    )


def thresholds(sketches: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return one row per group, with `low_NAME` and `high_NAME` thresholds for each signal."""

    def estimate_quartiles(keys: list[str], prefix: str) -> DataFrame:
        estimates = quantiles.estimate_quantiles(
            sketches, keys, {"q1": 0.25, "q3": 0.75}
        )
        return estimates.selectExpr(
            *keys, *(f"{c} AS {prefix}_{c}" for c in ("n", "q1", "q3"))
        )

    quartiles = estimate_quartiles([*GROUP_COLUMNS, "signal"], "group")
    for keys, prefix in ((["lang", "signal"], "lang"), (["signal"], "corpus")):
        quartiles = lookup_join(
            quartiles, checkpoint_with_metrics(estimate_quartiles(keys, prefix)), keys
        )
    q1, q3 = (
        f"CASE WHEN group_n >= {rules.min_group} THEN group_{q}"
        f" WHEN lang_n >= {rules.min_group} THEN lang_{q} ELSE corpus_{q} END AS {q}"
        for q in ("q1", "q3")
    )
    threshold_exprs = []
    for signal in rules.signals:
        margin = f"{rules.tolerance}D * greatest(q3 - q1, {signal.min_spread}D)"
        lower_bound = f"q1 - {margin}" if signal.two_sided else "0D"
        signal_filter = f"FILTER (WHERE signal = '{signal.name}')"
        threshold_exprs.append(
            f"max({lower_bound}) {signal_filter} AS low_{signal.name}"
        )
        threshold_exprs.append(
            f"max(q3 + {margin}) {signal_filter} AS high_{signal.name}"
        )
    return aggregate(
        quartiles.selectExpr(*GROUP_COLUMNS, "signal", q1, q3),
        GROUP_COLUMNS,
        *threshold_exprs,
    )


def _identity_columns() -> list[Column]:
    return [
        *map(column, ("doc_id", *GROUP_COLUMNS)),
        xxhash64("text").alias("text_hash"),
    ]


def _count_repeated_words_sql(words: str) -> str:
    """Build SQL that sorts candidate windows to find duplicates and counts the words they cover."""
    window_words = ", ".join(
        f"{words}[i + {offset}]" for offset in range(REPEAT_WINDOW)
    )
    window = f"struct(concat_ws(' ', {window_words}) AS phrase, i AS start)"
    duplicates = _filter_duplicates_sql(
        f"transform({_candidate_windows_sql(words)}, i -> {window})", "{}.phrase"
    )
    covered_lengths = (
        f"transform(found, (at, j) -> least({REPEAT_WINDOW}, get(found, j + 1) - at))"
    )
    total_covered = f"aggregate({covered_lengths}, 0, (total, n) -> total + n)"
    count_expr = let_binding("found", f"sort_array({duplicates}.start)", total_covered)
    return f"if(size({words}) > {REPEAT_WINDOW}, {count_expr}, 0)"


def _candidate_windows_sql(words: str) -> str:
    """Build SQL for the start offsets of windows with a duplicate hash. Most texts have none."""
    hashes = f"transform({words}, word -> xxhash64(word))"
    for width in (1, 2, 4):
        next_hashes = f"slice(runs, {width + 1}, size(runs))"
        combined_hashes = (
            f"zip_with(runs, {next_hashes}, (a, b) -> a ^ shiftleft(b, {width}))"
        )
        hashes = let_binding("runs", hashes, combined_hashes)
    n_windows = f"size({words}) - {REPEAT_WINDOW - 1}"
    # Pack each start offset into the low 32 bits of its hash, so the sort runs on plain longs.
    packed = f"transform(hashes, (h, i) -> h & {-(2**32)} | i)"
    starts = f"transform({_filter_duplicates_sql(packed, 'shiftright({}, 32)')}, h -> int(h & {2**32 - 1}))"
    candidates = f"if(size(array_distinct(hashes)) = size(hashes), array(), {starts})"
    return let_binding("hashes", f"slice({hashes}, 1, {n_windows})", candidates)


def _filter_duplicates_sql(values: str, key_template: str) -> str:
    """Build SQL that keeps the `values` with a duplicate key, given a format string for the key."""
    current_key, prev_key, next_key = map(
        key_template.format, ("v", "get(sorted, j - 1)", "get(sorted, j + 1)")
    )
    duplicates = f"filter(sorted, (v, j) -> {current_key} = {prev_key} OR {current_key} = {next_key})"
    return let_binding("sorted", f"sort_array({values})", duplicates)
