"""Detect and redact PII in a DataFrame's text column, in a single pass without a shuffle."""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from strayhit.llm.batches import map_texts
from strayhit.llm.columns import rewrite_text, clean_text_column
from strayhit.llm.pii.detector import Finding, PiiDetector
from strayhit.llm.pii.spans import TRIGGER_PATTERN

_SPAN_SQL_TYPE = "STRUCT<kind: STRING, start: LONG, end: LONG, is_base: BOOLEAN, probability: DOUBLE>"
_FINDING_ARROW_TYPE = pa.struct(
    zip(
        Finding._fields, (pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.float64())
    )
)


def find_pii(
    docs: DataFrame,
    detector: PiiDetector,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns and `spans`, an array of `Finding`, for every row.

    Offsets are in code points. Spans are sorted by start offset, then in `KINDS` order, and may
    overlap. Null or empty text has no spans, and long text is scanned in full, in linear time. Rows
    are processed independently, so duplicates and nulls are allowed, and empty input gives empty
    output. `spans` replaces any `keep` column of the same name.
    """

    def detect_batch(texts: pa.Array) -> list[pa.Array]:
        trigger_mask = pc.match_substring_regex(texts, TRIGGER_PATTERN)
        findings = iter(detector.find(texts.filter(trigger_mask).to_pylist()))
        spans = [
            next(findings) if has_trigger else []
            for has_trigger in trigger_mask.to_pylist()
        ]
        return [pa.array(spans, pa.list_(_FINDING_ARROW_TYPE))]

    return map_texts(
        docs,
        [clean_text_column(text_col)],
        detect_batch,
        f"spans ARRAY<{_SPAN_SQL_TYPE}>",
        keep,
    )


def redact_pii(
    docs: DataFrame, detector: PiiDetector, text_col: str = "text"
) -> DataFrame:
    """Replace each `find_pii` span with a placeholder such as `<EMAIL>`, and add `n_redactions`.

    Overlapping spans are merged and use the first span's placeholder. All rows and columns are
    preserved, except that an existing `n_redactions` column is overwritten. Null text stays null.
    """

    def redact_batch(texts: pa.Array) -> list[pa.Array]:
        trigger_mask = pc.match_substring_regex(texts, TRIGGER_PATTERN)
        candidate_texts = texts.filter(trigger_mask).to_pylist()
        results = list(
            map(_redact_text, candidate_texts, detector.find(candidate_texts))
        )
        redacted = pa.array([text for text, _ in results], texts.type)
        counts = pa.array([n for _, n in results], pa.int64())
        return [
            pc.replace_with_mask(texts, trigger_mask, redacted),
            pc.replace_with_mask(pa.repeat(0, len(texts)), trigger_mask, counts),
        ]

    def apply_redaction(df: DataFrame) -> DataFrame:
        schema = "text STRING, n_redactions LONG"
        return map_texts(df, [df["text"]], redact_batch, schema, df.columns)

    return rewrite_text(docs, text_col, apply_redaction, ["n_redactions"])


def _redact_text(text: str, findings: Sequence[Finding]) -> tuple[str, int]:
    parts, last_end = [], 0
    for finding in findings:
        if finding.start >= last_end:
            parts.append(f"{text[last_end : finding.start]}<{finding.kind.upper()}>")
        last_end = max(last_end, finding.end)
    return "".join(parts) + text[last_end:], len(parts)
