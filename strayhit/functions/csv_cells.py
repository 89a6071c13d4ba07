"""SQL expressions for strict CSV cell parsing.

Spark's own CSV parser repairs stray and missing quotes. A log loader must report such records
instead, so these expressions accept only cells that are unquoted or correctly quoted.
"""

from strayhit.functions.text import strip_quotes

BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers keep matching linear and avoid stack overflows on long records.
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
CELL_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|[^,"\r\n]*+)'

# Ordered from narrowest to widest.
VALUE_TYPES = ("empty", "integer", "double", "string")


def split_raw_cells(record: str) -> str:
    """Split a record into cells, keeping quotes; null if it is null, empty or badly quoted."""
    return rf"""CASE
        WHEN {record} = '' THEN NULL
        WHEN NOT (contains({record}, '"') OR contains({record}, char(10))
                  OR contains({record}, char(13))) THEN split({record}, ',')
        WHEN {record} RLIKE r'^{CELL_PATTERN}(?:,{CELL_PATTERN})*+\z'
            THEN regexp_extract_all(concat({record}, ','), r'({CELL_PATTERN}),', 1)
    END"""


def parse_cell(raw_cell: str) -> str:
    """Unquote and unescape a raw cell. Empty cells, quoted or not, become null."""
    return f"""CASE
        WHEN {raw_cell} IN ('', '""') THEN NULL
        WHEN startswith({raw_cell}, '"') THEN replace({strip_quotes(raw_cell)}, '""', '"')
        ELSE {raw_cell}
    END"""


def strip_byte_order_mark(text: str) -> str:
    """Remove one leading byte-order mark, if present."""
    return f"if(startswith({text}, '{BYTE_ORDER_MARK}'), substr({text}, 2), {text})"


def value_type_rank(value: str) -> str:
    """Return the index in `VALUE_TYPES` of the narrowest type that can represent the value."""
    return rf"""CASE
        WHEN {value} IS NULL THEN 0
        WHEN NOT {value} RLIKE r'^[+-]?\d+(?:\.\d+)?\z' THEN 3
        WHEN contains({value}, '.') OR try_cast({value} AS BIGINT) IS NULL THEN 2
        ELSE 1
    END"""
