"""Data quality metrics for parse failures and delivery lag."""

from pyspark.sql import DataFrame

from strayhit.functions.text import mask_line
from strayhit.operators.frames import aggregate, evaluate_once
from strayhit.operators.grammars import DEFAULT_GRAMMAR, LineGrammar
from strayhit.operators.parsing import (
    DEFAULT_PARSE_OPTIONS,
    ParseOptions,
    classify_lines,
)

# The relative rank error of an approximate quantile is at most 1 / accuracy.
LAG_PERCENTILE_ACCURACY = 2_000


def validate_deliveries(
    lines_df: DataFrame, options: ParseOptions = DEFAULT_PARSE_OPTIONS
) -> DataFrame:
    """Count parse outcomes per server and day, and report whether each log passes strict mode."""
    counts_df = aggregate(
        classify_lines(lines_df, options),
        ["server_id", "collected_on"],
        "count(*) AS n_lines",
        "count_if(outcome = 'unmatched') AS n_unmatched",
        "count_if(outcome = 'bad_time') AS n_bad_time",
        "count_if(outcome = 'bad_status') AS n_bad_status",
        "count_if(outcome = 'entry') AS n_entries",
        "min(if(outcome IN ('bad_time', 'bad_status'), line_id, NULL)) AS first_bad_line_id",
    )
    return counts_df.selectExpr("*", "first_bad_line_id IS NULL AS accepted")


def summarize_unmatched_patterns(
    lines_df: DataFrame, grammar: LineGrammar = DEFAULT_GRAMMAR
) -> DataFrame:
    """Group unmatched lines by their masked pattern to show which formats the grammar misses."""
    unmatched_df = evaluate_once(lines_df, "matches", grammar.matches()).where(
        "NOT matches"
    )
    return aggregate(
        unmatched_df.selectExpr(
            "line_id", "server_id", f"{mask_line('line')} AS shape"
        ),
        ["shape"],
        "count(*) AS n",
        "count(DISTINCT server_id) AS n_servers",
        "min(line_id) AS first_line_id",
    )


def compute_delivery_lag_stats(entries_df: DataFrame) -> DataFrame:
    """Compute the min, max and approximate quantiles of `received_at - datetime` per server."""
    lags_df = entries_df.selectExpr(
        "server_id", "unix_millis(received_at) - unix_millis(datetime) AS ms"
    )
    stats_df = aggregate(
        lags_df,
        ["server_id"],
        "count(*) AS n",
        "min(ms) AS min_ms",
        f"percentile_approx(ms, array(0.5, 0.95, 0.99), {LAG_PERCENTILE_ACCURACY}) AS quantiles",
        "max(ms) AS max_ms",
    )
    return stats_df.selectExpr(
        "server_id",
        "n",
        "min_ms",
        "quantiles[0] AS p50_ms",
        "quantiles[1] AS p95_ms",
        "quantiles[2] AS p99_ms",
        "max_ms",
    )
