"""Synthetic access-log lines for testing the jobs at any scale."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from strayhit.functions.times import format_utc_time

# Status codes, request line and maximum age of the generated log lines.
STATUSES = (200, 301, 404, 500)
REQUEST = "GET /index.html HTTP/1.1"
MAX_AGE_SECONDS = 100_000

DEFAULT_LINE_COUNT = 1_000
_LINES_PER_TASK = 2_000_000


def generate_synthetic_lines(
    spark: SparkSession,
    n_lines: int = DEFAULT_LINE_COUNT,
    seed: int = 42,
    anchor: datetime | None = None,
) -> DataFrame:
    """Generate `n_lines` lines with uniformly sampled IPs, statuses and timestamps up to `anchor`.

    `anchor` defaults to now, and a naive datetime is treated as UTC. Each random value is a hash of
    the seed and the `line_id`, so reruns and task retries produce the same lines.
    """
    if n_lines < 0:
        raise ValueError("the number of lines must not be negative")
    anchor = anchor or datetime.now(UTC)
    end_seconds = int(
        anchor.replace(tzinfo=anchor.tzinfo or UTC, microsecond=0).timestamp()
    )

    def random_int_expr(salt: str, upper_bound: int) -> str:
        return f"int(pmod(xxhash64({seed:d}L, '{salt}', id), {upper_bound}))"

    octet_exprs = ", ".join(
        f"string({random_int_expr(f'octet {index}', 256)})" for index in range(4)
    )
    fields_df = spark.range(
        0,
        n_lines,
        numPartitions=max(
            spark.sparkContext.defaultParallelism, n_lines // _LINES_PER_TASK
        ),
    ).selectExpr(
        "id AS line_id",
        f"concat_ws('.', {octet_exprs}) AS ip",
        f"timestamp_seconds({end_seconds}L - {random_int_expr('age', MAX_AGE_SECONDS + 1)}) AS instant",
        f"string(array{STATUSES}[{random_int_expr('status', len(STATUSES))}]) AS status",
    )
    line_expr = f"""concat(ip, ' - - [', {format_utc_time('instant')}, '] "{REQUEST}" ', status, ' -')"""
    return fields_df.selectExpr("line_id", f"{line_expr} AS line")
