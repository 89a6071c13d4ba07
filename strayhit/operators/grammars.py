"""Regex grammars for matching request log lines and extracting their fields."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    regexp_extract,
    regexp_like,
    regexp_replace,
    size,
    when,
)

from strayhit.functions.text import byte_substr
from strayhit.functions.times import TIME_PATTERN, time_text_or_null
from strayhit.operators.frames import evaluate_once, with_columns

REQUIRED_FIELDS = ("ip", "datetime", "request", "status")


@dataclass(frozen=True)
class LineGrammar:
    """A Java regex matched at the start of a line, with its capture group names in order.

    The names must include `REQUIRED_FIELDS`. An unmatched optional group yields an empty string.
    """

    pattern: str
    fields: tuple[str, ...] = REQUIRED_FIELDS

    def __post_init__(self) -> None:
        missing = [name for name in REQUIRED_FIELDS if name not in self.fields]
        if missing:
            raise ValueError(f"the grammar lacks the fields {missing}")

    def matches(self) -> Column:
        """Return whether `line` matches the grammar; false for a null line."""
        return coalesce(regexp_like("line", lit(self._anchored)), lit(False))

    def split(self, lines_df: DataFrame) -> DataFrame:
        """Add one string column per field; all are null where `line` does not match."""
        groups = range(1, len(self.fields) + 1)
        # Extract all groups in a single match, joined by newlines. Fall back to one match per
        # group only when a field itself contains a newline.
        replacement = "\n".join(f"${group}" for group in groups)
        joined_groups = regexp_replace("line", f"{self._anchored}(?s:.*)", replacement)
        split_expr = "if(_joined <> line, split(_joined, char(10)), NULL)"
        fallback = array(
            *(regexp_extract("line", self._anchored, group) for group in groups)
        )
        fields = coalesce(when(size("_pieces") > len(groups), fallback), "_pieces")

        lines_df = evaluate_once(lines_df, "_joined", joined_groups)
        lines_df = evaluate_once(lines_df, "_pieces", split_expr)
        lines_df = evaluate_once(lines_df, "_fields", fields)
        columns = {name: f"_fields[{index}]" for index, name in enumerate(self.fields)}
        return with_columns(lines_df, **columns).drop("_joined", "_pieces", "_fields")

    def split_for_typing(self, lines_df: DataFrame) -> DataFrame:
        """Like `split`, but `datetime` is null unless it starts with a well-formed timestamp.

        Where it is null, the other fields may be null as well.
        """
        return with_columns(
            self.split(lines_df), datetime=time_text_or_null("datetime")
        )

    @property
    def _anchored(self) -> str:
        return f"^(?:{self.pattern})"


# TIME and REQUEST match lazily. The atomic groups skip ahead to the next bracket or quote and
# prevent backtracking to a longer TIME, which cannot help, so matching takes linear time.
_IP_PATTERN = r"\d+\.\d+\.\d+\.\d+"
_REQUEST_PATTERN = r'(?>[^"\n]*)[^\n]*?'
_TIME_AND_REQUEST_PATTERN = rf'\[(?>((?>[^\]\n]*)[^\n]*?)\] ")({_REQUEST_PATTERN})"'


class _DefaultGrammar(LineGrammar):
    """Fast path used by nearly every job: one match validates the line and timestamp formats.

    Fields are then sliced at fixed delimiters, which is far cheaper than extracting capture groups.
    """

    def split_for_typing(self, lines_df: DataFrame) -> DataFrame:
        line_pattern = (
            rf'^{_IP_PATTERN} - - \[({TIME_PATTERN}\] "{_REQUEST_PATTERN}" \d+) -'
        )
        status = "substring_index(_cut, ' ', -1)"
        quote_pos = """instr(_cut, '"')"""
        request_length = (
            f"octet_length(_cut) - {quote_pos} - octet_length({status}) - 2"
        )
        field_exprs = {
            "ip": "substring_index(line, ' ', 1)",
            "datetime": "_cut",
            "request": byte_substr("_cut", f"{quote_pos} + 1", request_length),
            "status": status,
        }
        lines_df = evaluate_once(
            lines_df, "_cut", f"regexp_extract(line, r'{line_pattern}', 1)"
        )
        columns = {
            name: f"if(_cut <> '', {expr}, NULL)" for name, expr in field_exprs.items()
        }
        return with_columns(lines_df, **columns).drop("_cut")


# IP - - [TIME] "REQUEST" STATUS -
DEFAULT_GRAMMAR = _DefaultGrammar(
    rf"({_IP_PATTERN}) - - {_TIME_AND_REQUEST_PATTERN} (\d+) -"
)

# CLIENT IDENT USER [TIME] "REQUEST" STATUS SIZE, optionally followed by "REFERRER" "AGENT"
WIDE_GRAMMAR = LineGrammar(
    rf'([^ \n]+) [^ \n]+ ([^ \n]+) {_TIME_AND_REQUEST_PATTERN} (\d+) (-|\d+)(?: ("[^"]*") ("[^"]*"))?',
    ("ip", "user_name", "datetime", "request", "status", "size", "referrer", "agent"),
)
