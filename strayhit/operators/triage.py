"""Reports that help analysts triage the anomalies of a detection.

`entries_df` holds the rows that the detection counted. `labelled_df` is
`detection.label(entries_df)`, and `anomalies_df` is `detection.anomalies(entries_df)`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from strayhit.forest import Detection
from strayhit.forest.cutoffs import IS_FLAGGED
from strayhit.functions.sql_text import (
    double_literal,
    unpivot_features,
    over_clause,
    string_literals,
)
from strayhit.functions.text import IS_ERROR, request_method, request_path
from strayhit.operators.frames import aggregate, count_by, with_columns
from strayhit.operators.joins import lookup_join
from strayhit.operators.ordering import (
    with_preceding_aggregates,
    with_running_count,
    sessionize,
)
from strayhit.storage import checkpoint, checkpoint_with_metrics

SWEEP_PER_MILLE = (1, 5, 10, 20, 50, 100, 250, 500)
QUANTILES_PER_MILLE = (500, 950, 990)
REVIEW_LIST_LENGTH = 20
INCIDENT_GAP_SECONDS = 1_800
CONTEXT_SECONDS = 300


def sweep_contamination(
    detection: Detection,
    entries_df: DataFrame,
    per_mille: Sequence[int] = SWEEP_PER_MILLE,
) -> DataFrame:
    """Count the entries and IPs flagged at each contamination level, given in thousandths.

    Entry counts come from the scored feature vectors; an IP is flagged by its maximum score.
    """
    cutoffs = detection.cutoffs([level / 1000 for level in per_mille])
    min_cutoff = double_literal(min(cutoffs.values(), default=None))
    # Deduplicate first: salting cannot split identical rows, and a hot IP has many of them.
    client_vectors_df = entries_df.select("ip", *detection.features).distinct()
    candidates_df = detection.score(client_vectors_df).where(f"score > {min_cutoff}")
    clients_df = aggregate(candidates_df, ["ip"], "max(score) AS score")
    scores_df = detection.scores.frame.selectExpr(
        "score", "n", "false AS is_client"
    ).union(clients_df.selectExpr("score", "0L", "true"))
    level_structs = (
        f"({level}, {double_literal(cutoffs.get(level / 1000))})" for level in per_mille
    )
    return aggregate(
        scores_df.selectExpr(
            "*", f"inline(array({', '.join(level_structs)})) AS (per_mille, cutoff)"
        ),
        ["per_mille"],
        "sum(n) AS n",
        f"{_ceil_per_mille_expr('sum(n) - 1')} AS max_flagged",
        "max(cutoff) AS cutoff",
        f"sum(if({IS_FLAGGED}, n, 0)) AS n_flagged",
        f"count_if(is_client AND {IS_FLAGGED}) AS n_clients",
    )


def _ceil_per_mille_expr(count_expr: str) -> str:
    """Build SQL for `ceil(count_expr * per_mille / 1000)` using exact integer arithmetic."""
    return f"(({count_expr}) * per_mille + 999) DIV 1000"


def compute_daily_score_quantiles(
    detection: Detection,
    daily_counts_df: DataFrame,
    per_mille: Sequence[int] = QUANTILES_PER_MILLE,
) -> DataFrame:
    """Compute nearest-rank score quantiles per date, with levels given in thousandths.

    `daily_counts_df` is the count table by `log_date`. It is smaller than a quantile sketch of
    the rows would be, and gives exact results.
    """
    scores = checkpoint_with_metrics(detection.score(daily_counts_df))
    rank_expr = _ceil_per_mille_expr("n_total")
    return (
        with_running_count(scores, ["log_date"], ["score", *detection.features])
        .selectExpr(
            "*", f"explode(array({', '.join(map(str, per_mille))})) AS per_mille"
        )
        .where(f"{rank_expr} BETWEEN n_before + 1 AND n_before + n")
        .selectExpr("log_date", "per_mille", "n_total AS n", "score AS cutoff")
    )


def build_daily_review_list(
    detection: Detection, entries_df: DataFrame, top_n: int = REVIEW_LIST_LENGTH
) -> DataFrame:
    """Rank each date's `top_n` highest-scoring entries as `place`; ties go to the lower `line_id`.

    They all belong to the date's `top_n` highest-scoring feature vectors, so the join filters out
    nearly every entry, and each task then emits at most `top_n` rows per date.
    """
    join_keys = ["log_date", *detection.features]
    top_vectors_df = (
        detection.score(count_by(entries_df, join_keys))
        .selectExpr(
            *join_keys,
            "score",
            f"rank() {over_clause(['log_date'], ['score DESC'])} AS place",
        )
        .where(f"place <= {top_n}")
        .drop("place")
    )
    rank_expr = (
        f"row_number() {over_clause(['log_date'], ['score DESC', 'line_id'])} AS place"
    )
    return (
        lookup_join(entries_df, checkpoint_with_metrics(top_vectors_df), join_keys)
        .selectExpr("log_date", rank_expr, "line_id", "score")
        .where(f"place <= {top_n}")
    )


def with_raw_lines(selected_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Join the raw `line` to a few rows by `line_id`, so upstream stages need not carry text."""
    return lookup_join(
        lines_df.select("line_id", "line"),
        checkpoint_with_metrics(selected_df),
        ["line_id"],
    )


def rank_clients(labelled_df: DataFrame) -> DataFrame:
    """Rank the IPs with flagged entries by their flagged count; ties share a `place`."""
    clients_df = checkpoint(
        aggregate(
            labelled_df,
            ["ip"],
            "count(*) AS n",
            f"count_if({IS_FLAGGED}) AS n_flagged",
            f"count_if({IS_FLAGGED}) / count(*) AS flagged_share",
            "max(score) AS max_score",
            f"min(if({IS_FLAGGED}, datetime, NULL)) AS first_flagged",
            f"max(if({IS_FLAGGED}, datetime, NULL)) AS last_flagged",
        ).where("n_flagged > 0")
    )
    # Sort only the distinct counts rather than every IP.
    histogram = checkpoint_with_metrics(count_by(clients_df, ["n_flagged"]))
    ranks = histogram.derive(with_running_count(histogram, [], ["-n_flagged"]))
    return lookup_join(
        clients_df, ranks.select("n_flagged", "n_before + 1 AS place"), ["n_flagged"]
    )


def summarize_flagged_paths(detection: Detection, entries_df: DataFrame) -> DataFrame:
    """Summarize flagged entries by method and path; `lift` is relative to the overall flag rate."""
    n_flagged = detection.verdicts.frame.where(IS_FLAGGED).agg(F.sum("n")).first()[0]
    overall_rate = double_literal(n_flagged / detection.n_rows if n_flagged else None)
    return aggregate(
        detection.label(entries_df),
        [
            f"{request_method('request')} AS method",
            f"{request_path('request')} AS path",
        ],
        "count(*) AS n",
        f"count_if({IS_FLAGGED}) AS n_flagged",
        f"count(DISTINCT if({IS_FLAGGED}, ip, NULL)) AS n_flagged_clients",
        f"count_if({IS_FLAGGED}) / count(*) / {overall_rate} AS lift",
    ).where("n_flagged > 0")


def count_by_hour_of_week(detection: Detection) -> DataFrame:
    """Count total and flagged entries for each of the week's 168 hours, including empty ones."""
    vectors_df = detection.verdicts.frame
    hour_spine_df = vectors_df.sparkSession.range(
        0, 7 * 24, numPartitions=1
    ).selectExpr("int(id DIV 24) AS day_of_week", "int(id % 24) AS hour", "0L AS n")
    return aggregate(
        vectors_df.unionByName(hour_spine_df, allowMissingColumns=True),
        ["day_of_week", "hour"],
        "sum(n) AS n",
        f"sum(if({IS_FLAGGED}, n, 0)) AS n_flagged",
        "try_divide(sum(n * score), sum(n)) AS mean_score",
    )


def group_incidents(
    anomalies_df: DataFrame, gap_seconds: int = INCIDENT_GAP_SECONDS
) -> DataFrame:
    """Sessionize each IP's anomalies into incidents, split at gaps longer than `gap_seconds`."""
    events_df = checkpoint(
        anomalies_df.select("line_id", "server_id", "ip", "datetime", "score")
    )
    incidents_df = aggregate(
        sessionize(events_df, ["ip"], "datetime", gap_seconds),
        ["ip", "session_start AS started_at"],
        "max(datetime) AS ended_at",
        "count(*) AS n_flagged",
        "count(DISTINCT server_id) AS n_servers",
        "max(score) AS max_score",
        "min(if(datetime = session_start, line_id, NULL)) AS first_line_id",
    )
    return incidents_df.selectExpr("first_line_id", "* EXCEPT (first_line_id)")


def count_surrounding_activity(
    detection: Detection,
    entries_df: DataFrame,
    context_seconds: int = CONTEXT_SECONDS,
    carry: Sequence[str] = ("request",),
) -> DataFrame:
    """For each flagged entry, count its IP's requests within `context_seconds` before and after.

    A range self-join would be quadratic during a traffic spike. Instead, marker rows for the start
    and end of each anomaly's window are sorted with the entries, and the results are differences
    of running counts. Only the entries of IPs with an anomaly are shuffled, and only once.
    `entries_df` is scanned several times, so pass a materialized DataFrame. Columns listed in
    `carry` are passed through from the flagged entries.
    """
    flagged_ips = checkpoint_with_metrics(
        detection.anomalies(entries_df).select("ip").distinct()
    )
    ip_entries_df = lookup_join(entries_df, flagged_ips, ["ip"], "left_semi")
    window_start, entry, window_end = -1, 0, 1
    sides_expr = f"if({IS_FLAGGED}, array({window_start}, {entry}, {window_end}), array({entry}))"
    events_df = with_columns(
        detection.label(ip_entries_df), side=f"explode({sides_expr})"
    ).selectExpr(
        "ip",
        f"unix_seconds(datetime) + side * {context_seconds} AS second",
        "side",
        "line_id",
        f"{IS_FLAGGED} AS flagged",
        f"int(side = {entry} AND {IS_ERROR}) AS error",
        *(
            f"if(side = {entry} AND {IS_FLAGGED}, {name}, NULL) AS {name}"
            for name in carry
        ),
    )
    running_df = with_preceding_aggregates(
        events_df,
        ip_entries_df.count(),
        ["ip", "second", "side", "line_id"],
        sums={"entries": f"int(side = {entry})", "errors": "error"},
        latest={"previous": f"if(side = {entry}, struct(ip, line_id), NULL)"},
        keep="flagged",
    )

    def value_at(side: int, expr: str) -> str:
        return f"max(if(side = {side}, {expr}, NULL))"

    return aggregate(
        running_df,
        ["line_id", "ip"],
        f"timestamp_seconds({value_at(entry, 'second')}) AS datetime",
        *(f"max({name}) AS {name}" for name in carry),
        f"{value_at(entry, 'entries')} - {value_at(window_start, 'entries')} AS n_before",
        f"{value_at(window_end, 'entries')} - {value_at(entry, 'entries')} - 1 AS n_after",
        f"{value_at(window_end, 'errors')} - {value_at(window_start, 'errors')} - max(error) AS n_errors",
        f"{value_at(entry, 'if(previous.ip = ip, previous.line_id, NULL)')} AS previous_line_id",
    )


def explain_anomalies(detection: Detection) -> DataFrame:
    """Compute each feature's contribution to the score of each flagged feature vector.

    `FEATURE_effect` is the drop in score when only that feature is replaced with its mode.
    `main_feature` is the feature with the largest effect; ties go to the first.
    """
    features = detection.features
    unpivoted_df = detection.counts.frame.selectExpr(unpivot_features(features), "n")
    value_counts_df = aggregate(unpivoted_df, ["feature", "value"], "sum(n) AS n")
    modes_df = aggregate(
        value_counts_df, ["feature"], "min_by(value, struct(-n, value))"
    )
    modes = dict(modes_df.collect())

    def compute_effect(feature: str) -> Column:
        ablated_features = (
            f"{modes.get(name, 0)}L" if name == feature else name for name in features
        )
        return col("score") - detection.forest.score_of(*ablated_features)["score"]

    effects = {f"{name}_effect": compute_effect(name) for name in features}
    argmax_expr = f"array_position(array({', '.join(effects)}), array_max(array({', '.join(effects)})))"
    flagged_df = detection.verdicts.frame.where(IS_FLAGGED).select(
        *features, "n", "score"
    )
    return flagged_df.withColumns(effects).selectExpr(
        "*", f"elt(int({argmax_expr}), {string_literals(features)}) AS main_feature"
    )
