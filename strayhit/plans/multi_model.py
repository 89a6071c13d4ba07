"""Anomaly detection with multiple forests: per server, per week, per seed, or by iterative refits."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame

from strayhit.forest import (
    DEFAULT_CONTAMINATION,
    DEFAULT_FOREST,
    Detection,
    ForestSettings,
    GroupedDetector,
)
from strayhit.forest.cutoffs import IS_FLAGGED
from strayhit.forest.settings import MAX_CONTAMINATION
from strayhit.functions.sql_text import over_clause
from strayhit.operators.frames import aggregate, count_by
from strayhit.operators.joins import lookup_join
from strayhit.operators.parsing import FEATURES
from strayhit.storage import Measured, checkpoint, checkpoint_with_metrics

STABILITY_RUNS = 5
TRIMMING_PASSES = 3


def fit_server_detectors(
    entries: DataFrame, servers: DataFrame, settings: ForestSettings = DEFAULT_FOREST
) -> tuple[GroupedDetector, Measured]:
    """Fit a detector per `server_id`, including null, using the contamination from `servers`.

    A missing or out-of-range contamination falls back to the default. Also returns the labelled
    count table, with each server's `host_name` and `contamination`.
    """
    counts = count_by(entries, ["server_id", *FEATURES])
    is_in_range = f"contamination > 0 AND contamination <= {MAX_CONTAMINATION}D"
    counts = lookup_join(
        counts, checkpoint_with_metrics(servers), ["server_id"], "left"
    ).selectExpr(
        *counts.columns,
        "host_name",
        f"if({is_in_range}, contamination, {DEFAULT_CONTAMINATION}D) AS contamination",
    )
    return GroupedDetector.fit(
        checkpoint_with_metrics(counts),
        ["server_id"],
        FEATURES,
        "contamination",
        settings,
    )


def detect_per_server(
    entries: DataFrame, servers: DataFrame, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Return the entries flagged as anomalies by their own server's detector."""
    entries = checkpoint(entries)
    _, predictions = fit_server_detectors(entries, servers, settings)
    flagged = predictions.where(IS_FLAGGED).select("* EXCEPT (n, anomaly)")
    return lookup_join(entries, flagged, ["server_id", *FEATURES])


def backtest_weekly(
    entries: DataFrame,
    contamination: float = DEFAULT_CONTAMINATION,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Label each week's entries with a detector fitted on the previous week.

    A week is skipped unless the previous week has entries on all seven days.
    """
    week_key = ["week_start"]
    join_keys = ["week_start", *FEATURES]
    entries = checkpoint(
        entries.selectExpr("*", "date_sub(log_date, day_of_week) AS week_start")
    )
    counts = checkpoint(count_by(entries, join_keys))

    # Shift the training counts forward so that they are keyed by the week to be scored.
    training_counts = counts.selectExpr(
        "date_add(week_start, 7) AS week_start", *FEATURES, "n"
    )
    days_per_week = aggregate(
        training_counts, week_key, "count(DISTINCT day_of_week) AS n_days"
    )
    eligible_weeks = checkpoint_with_metrics(days_per_week.where("n_days = 7"))

    def filter_eligible_weeks(df: DataFrame) -> Measured:
        return checkpoint_with_metrics(
            lookup_join(df, eligible_weeks, week_key, "left_semi")
        )

    detector, _ = GroupedDetector.fit(
        filter_eligible_weeks(training_counts),
        week_key,
        FEATURES,
        contamination,
        settings,
    )
    return lookup_join(
        entries, detector.judge(filter_eligible_weeks(counts.drop("n"))), join_keys
    )


def vote_across_seeds(
    counts: DataFrame,
    n_runs: int = STABILITY_RUNS,
    contamination: float = DEFAULT_CONTAMINATION,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Score a count table with consecutive seeds; `votes` counts the runs that flag a vector."""
    replicated = checkpoint_with_metrics(
        counts.selectExpr(f"explode(sequence(1, {n_runs})) AS run_id", *FEATURES, "n")
    )
    _, predictions = GroupedDetector.fit(
        replicated,
        ["run_id"],
        FEATURES,
        contamination,
        settings,
        seed_offset="run_id - 1",
    )
    return predictions.frame.selectExpr(
        "run_id",
        *FEATURES,
        "n",
        "score",
        f"{IS_FLAGGED} AS flagged",
        f"int(count_if({IS_FLAGGED}) {over_clause(FEATURES)}) AS votes",
    )


def detect_with_trimming(
    entries: DataFrame,
    n_passes: int = TRIMMING_PASSES,
    contamination: float = DEFAULT_CONTAMINATION,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Iteratively remove flagged entries and refit, to find anomalies masked by stronger ones.

    Entries with the same feature vector are removed together, so all passes run on the count table
    and the entries are joined once at the end. `round_no` is the pass that flagged an entry, and
    `n_remaining` is the number of entries at the start of that pass.
    """
    entries = checkpoint(entries)
    remaining = count_by(entries, FEATURES)
    flagged_dfs = []
    for pass_index in range(n_passes):
        pass_settings = replace(settings, seed=settings.seed + pass_index)
        detection = Detection.of_counts(
            remaining, FEATURES, contamination, pass_settings
        )
        predictions = detection.verdicts.frame
        flagged_dfs.append(
            predictions.where(IS_FLAGGED).selectExpr(
                *FEATURES,
                f"{pass_index + 1} AS round_no",
                f"{detection.n_rows}L AS n_remaining",
                "score",
                "cutoff",
            )
        )
        remaining = predictions.where(f"NOT {IS_FLAGGED}")
    return lookup_join(
        entries, checkpoint_with_metrics(reduce(DataFrame.union, flagged_dfs)), FEATURES
    )
