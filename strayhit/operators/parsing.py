"""Parse raw lines, message payloads and exported string fields into typed log entries.

An *entry* is a line that matches the grammar and has a valid timestamp and status. All transforms
run row by row in the JVM, support batch and streaming input, and pass other columns through.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from strayhit.functions import times
from strayhit.functions.text import try_decode_utf8, parse_unsigned_long, strip_quotes
from strayhit.operators.frames import evaluate_once, with_columns
from strayhit.operators.grammars import DEFAULT_GRAMMAR, WIDE_GRAMMAR, LineGrammar

FEATURES = ("hour", "day_of_week", "status")

_MAX_OFFSET_MINUTES = 18 * 60
_IS_VALID = "log_date IS NOT NULL AND status IS NOT NULL"
_OUTCOME_EXPR = (
    "CASE WHEN log_date IS NULL THEN 'bad_time' WHEN status IS NULL THEN 'bad_status' "
    "ELSE 'entry' END"
)


@dataclass(frozen=True)
class ParseOptions:
    """Options for parsing log lines.

    With `strict`, a matching line with an invalid timestamp or status fails the job.
    """

    grammar: LineGrammar = DEFAULT_GRAMMAR
    default_offset_minutes: int = 0
    strict: bool = False

    def __post_init__(self) -> None:
        if abs(self.default_offset_minutes) > _MAX_OFFSET_MINUTES:
            raise ValueError("the default offset must be within 18 hours of UTC")


DEFAULT_PARSE_OPTIONS = ParseOptions()


def extract_fields(
    lines_df: DataFrame, grammar: LineGrammar = DEFAULT_GRAMMAR
) -> DataFrame:
    """Keep the rows whose `line` matches the grammar, and add its fields as raw strings."""
    return grammar.split(lines_df).where("ip IS NOT NULL")


def cast_fields(fields_df: DataFrame, default_offset_minutes: int = 0) -> DataFrame:
    """Cast the `datetime` and `status` strings to typed values, or null if invalid.

    Spark timestamps drop the UTC offset, so the logged wall-clock time is added as `local_time`,
    along with its `offset_minutes`, `log_date`, `hour` and `day_of_week` (Monday is 0).
    """
    prechecked_df = with_columns(
        fields_df, datetime=times.time_text_or_null("datetime")
    )
    return cast_prechecked_fields(prechecked_df, default_offset_minutes)


def cast_prechecked_fields(
    fields_df: DataFrame, default_offset_minutes: int = 0
) -> DataFrame:
    """Like `cast_fields`, but assume `datetime` is null or starts with a well-formed timestamp."""
    fields_df = with_columns(fields_df, _time=times.zero_pad_time("datetime"))
    fields_df = evaluate_once(fields_df, "log_date", times.parse_local_date("_time"))
    fields_df = evaluate_once(fields_df, "status", parse_unsigned_long("status"))

    second_of_day = times.parse_local_second_of_day("_time")
    offset = times.parse_offset_minutes("_time", default_offset_minutes)
    midnight_epoch = f"bigint(unix_date(log_date)) * {times.SECONDS_PER_DAY}"
    return with_columns(
        fields_df,
        datetime=f"timestamp_seconds({midnight_epoch} + {second_of_day} - 60 * {offset})",
        local_time=f"CAST(log_date AS TIMESTAMP_NTZ) + {second_of_day} * INTERVAL '1' SECOND",
        offset_minutes=f"nvl2(log_date, {offset}, NULL)",
        hour=f"nvl2(log_date, {times.parse_local_hour('_time')}, NULL)",
        day_of_week="weekday(log_date)",
    ).drop("_time")


def classify_fields(fields_df: DataFrame) -> DataFrame:
    """Cast the fields and add `outcome`: `bad_time`, `bad_status` or `entry`."""
    return with_columns(cast_fields(fields_df), outcome=_OUTCOME_EXPR)


def parse_fields(fields_df: DataFrame) -> DataFrame:
    """Cast the fields and keep the rows with a valid timestamp and status."""
    return cast_fields(fields_df).where(_IS_VALID)


def classify_lines(
    lines_df: DataFrame, options: ParseOptions = DEFAULT_PARSE_OPTIONS
) -> DataFrame:
    """Add the typed fields and `outcome`: `unmatched`, `bad_time`, `bad_status` or `entry`."""
    typed_df = _extract_and_cast_fields(lines_df, options)
    is_match = expr("log_date IS NOT NULL") | options.grammar.matches()
    classified_df = evaluate_once(
        typed_df, "outcome", when(is_match, expr(_OUTCOME_EXPR)).otherwise("unmatched")
    )
    if not options.strict:
        return classified_df
    location_cols = [
        name for name in ("line_id", "line_no", "file_path") if name in lines_df.columns
    ]
    error_message = f"concat_ws(' ', {', '.join(['outcome', repr('in line'), *location_cols])}) || ': ' || line"
    strict_outcome = (
        f"if(outcome IN ('entry', 'unmatched'), outcome, raise_error({error_message}))"
    )
    return evaluate_once(classified_df, "outcome", strict_outcome)


def parse_lines(
    lines_df: DataFrame, options: ParseOptions = DEFAULT_PARSE_OPTIONS
) -> DataFrame:
    """Parse log lines and return the valid entries with their typed fields and features."""
    if options.strict:
        return (
            classify_lines(lines_df, options).where("outcome = 'entry'").drop("outcome")
        )
    return _extract_and_cast_fields(lines_df, options).where(_IS_VALID)


def _extract_and_cast_fields(lines_df: DataFrame, options: ParseOptions) -> DataFrame:
    fields_df = options.grammar.split_for_typing(lines_df)
    return cast_prechecked_fields(fields_df, options.default_offset_minutes)


def decode_messages(messages_df: DataFrame) -> DataFrame:
    """Decode `payload` into `line`, which is null unless the whole payload is valid UTF-8."""
    return with_columns(messages_df, line=try_decode_utf8("payload"))


def parse_messages(
    messages_df: DataFrame, options: ParseOptions = DEFAULT_PARSE_OPTIONS
) -> DataFrame:
    """Decode and parse message payloads, keeping only the valid entries."""
    return parse_lines(decode_messages(messages_df), options)


def parse_wide_lines(
    lines_df: DataFrame, grammar: LineGrammar = WIDE_GRAMMAR
) -> DataFrame:
    """Parse lines using a grammar with the fields of `WIDE_GRAMMAR`, treating `-` as null."""
    return with_columns(
        parse_lines(lines_df, ParseOptions(grammar)),
        user_name="nullif(user_name, '-')",
        size_bytes=parse_unsigned_long("size"),
        referrer=f"if(referrer = '', NULL, nullif({strip_quotes('referrer')}, '-'))",
        agent=f"if(agent = '', NULL, nullif({strip_quotes('agent')}, '-'))",
    ).drop("size")
