"""SQL expressions for `D/Mon/YYYY:H:M:S OFFSET` log timestamps and UTC date arithmetic."""

from strayhit.functions.sql_text import string_literals
from strayhit.functions.text import byte_substr

MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

OFFSET_PATTERN = r"[+-](?:(?:0\d|1[0-7]):?[0-5]\d|18:?00)|Z"
# Fully validates a timestamp, except for whether its month name and day of month exist.
TIME_PATTERN = (
    r"\d\d?/[A-Za-z]{3}/(?:2[01]\d\d|19\d\d|2200)"
    r":(?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d"
    rf"(?: (?:{OFFSET_PATTERN})?)?"
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def time_text_or_null(text: str) -> str:
    """Return the text if it matches `TIME_PATTERN`, otherwise null."""
    return rf"if({text} RLIKE r'^{TIME_PATTERN}\z', {text}, NULL)"


def zero_pad_time(text: str) -> str:
    """Zero-pad single-digit fields in a string that starts with a well-formed timestamp.

    The parsers below expect this format, in which every field has a fixed position:

        DD/Mon/YYYY:HH:MM:SS +HHMM
        1  4   8    13 16 19 22
    """
    is_padded = f"{byte_substr(text, 18, 1)} = ':' AND {byte_substr(text, 20, 1)} BETWEEN '0' AND '9'"
    return (
        rf"if({is_padded}, {text}, regexp_replace({text}, r'(?<!\d)\d(?!\d)', '0$0'))"
    )


def parse_local_date(time: str) -> str:
    """Parse the local date; null if the month or day does not exist."""
    day = byte_substr(time, 1, 2)
    month = byte_substr(time, 4, 3)
    year = byte_substr(time, 8, 4)
    month_number = f"string(find_in_set(lower({month}), '{','.join(MONTHS).lower()}'))"
    return f"nvl2({time}, try_cast(concat({year}, '-', {month_number}, '-', {day}) AS DATE), NULL)"


def parse_local_hour(time: str) -> str:
    """Parse the local hour."""
    return _parse_two_digits(time, 13)


def parse_local_second_of_day(time: str) -> str:
    """Parse the local time of day as seconds since midnight."""
    minute = _parse_two_digits(time, 16)
    second = _parse_two_digits(time, 19)
    return f"({parse_local_hour(time)} * {SECONDS_PER_HOUR} + {minute} * 60 + {second})"


def parse_offset_minutes(time: str, default: int) -> str:
    """Parse the offset in minutes east of UTC, falling back to `default` if it is missing."""
    minutes_position = f"if({byte_substr(time, 25, 1)} = ':', 26, 25)"
    magnitude = f"({_parse_two_digits(time, 23)} * 60 + {_parse_two_digits(time, minutes_position)})"
    return (
        f"CASE {byte_substr(time, 22, 1)} WHEN '+' THEN {magnitude} WHEN '-' THEN -{magnitude} "
        f"WHEN 'Z' THEN 0 ELSE {default:d} END"
    )


def _parse_two_digits(time: str, position: int | str) -> str:
    return f"int({byte_substr(time, position, 2)})"


def floor_to_multiple(number: str, step: int) -> str:
    """Round an integer down (toward negative infinity) to a multiple of `step`."""
    return f"({number} - pmod({number}, {step}))"


def truncate_to_utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_seconds({floor_to_multiple(f'unix_seconds({timestamp})', SECONDS_PER_HOUR)})"


def utc_epoch_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp as days since the Unix epoch."""
    return f"({floor_to_multiple(f'unix_seconds({timestamp})', SECONDS_PER_DAY)} DIV {SECONDS_PER_DAY})"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int({utc_epoch_day(timestamp)}))"


def format_utc_time(timestamp: str) -> str:
    """Format a timestamp as `DD/Mon/YYYY:HH:MM:SS +0000`."""
    date = utc_date(timestamp)
    second = f"pmod(unix_seconds({timestamp}), {SECONDS_PER_DAY})"
    day, hour, minute, second = (
        f"lpad(string({number}), 2, '0')"
        for number in (
            f"day({date})",
            f"{second} DIV {SECONDS_PER_HOUR}",
            f"{second} DIV 60 % 60",
            f"{second} % 60",
        )
    )
    month = f"elt(month({date}), {string_literals(MONTHS)})"
    return (
        f"concat({day}, '/', {month}, '/', string(year({date})), "
        f"':', {hour}, ':', {minute}, ':', {second}, ' +0000')"
    )
