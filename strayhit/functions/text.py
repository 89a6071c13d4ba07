"""SQL expressions for parsing numbers, payloads and request lines, and for masking log lines."""

IS_ERROR = "status BETWEEN 400 AND 599"
IS_CLIENT_ERROR = "status BETWEEN 400 AND 499"
IS_SERVER_ERROR = "status BETWEEN 500 AND 599"


def parse_unsigned_long(text: str) -> str:
    """Parse a string of ASCII digits as an integer below 2^63; null for any other input."""
    return f"if(trim(LEADING '0123456789' FROM {text}) = '', try_cast({text} AS BIGINT), NULL)"


def byte_substr(text: str, start: int | str, length: int | str) -> str:
    """Take a substring by byte position, which avoids scanning the characters before `start`."""
    return f"string(substr(binary({text}), {start}, {length}))"


def try_decode_utf8(payload: str) -> str:
    """Decode bytes as UTF-8; null if they contain any invalid sequence."""
    return f"try_validate_utf8(CAST({payload} AS STRING))"


def request_method(request: str) -> str:
    """Extract the HTTP method: the request line up to its first space."""
    return f"substring_index({request}, ' ', 1)"


def request_path(request: str) -> str:
    """Extract the request line's second field without its query string; null if it has no space."""
    target = f"substring_index(substring_index({request}, ' ', 2), ' ', -1)"
    return f"if(contains({request}, ' '), substring_index({target}, '?', 1), NULL)"


def mask_line(line: str) -> str:
    """Empty the quoted section, then replace digit runs with `9` and ASCII letter runs with `a`."""
    quotes_emptied = f"""regexp_replace({line}, '(?s)".*"', '""')"""
    return f"regexp_replace(regexp_replace({quotes_emptied}, '[0-9]+', '9'), '[A-Za-z]+', 'a')"


def strip_quotes(quoted: str) -> str:
    """Remove the opening and closing quotes from a quoted string."""
    return byte_substr(quoted, 2, f"octet_length({quoted}) - 2")
