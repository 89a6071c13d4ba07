"""Throttle alerts to at most one notification per IP address and quiet period."""

from functools import reduce

from pyspark.sql import DataFrame

from strayhit.functions.times import MICROS_PER_SECOND, floor_to_multiple
from strayhit.operators.frames import aggregate, with_columns
from strayhit.operators.joins import lookup_join
from strayhit.operators.ordering import with_preceding_aggregates
from strayhit.storage import Measured, checkpoint_as_table, checkpoint_with_metrics

QUIET_SECONDS = 900

_IS_RESOLVED = "opens AND link IS NULL"


def throttle_alerts(
    alerts_df: DataFrame, quiet_seconds: int = QUIET_SECONDS
) -> DataFrame:
    """Return the alerts that start a notification, with the `n_alerts` and `max_score` it covers.

    An IP's first alert, ordered by `received_at` and `message_id`, starts a notification covering
    alerts received less than `quiet_seconds` after it. The first alert not covered starts the next.
    `alerts_df` is scanned more than once, so pass a materialized DataFrame.
    """
    quiet_micros = quiet_seconds * MICROS_PER_SECOND
    events_df = alerts_df.selectExpr(
        "ip", "unix_micros(received_at) AS at", "message_id", "score"
    )
    starts_df = _find_notification_starts(
        checkpoint_with_metrics(events_df.select("ip", "at").distinct()), quiet_micros
    )

    # A quiet period overlaps two time buckets of its own length, and a bucket at most two periods.
    bucket_expr = floor_to_multiple("at", quiet_micros)
    periods_df = starts_df.selectExpr(
        "ip",
        "at AS opened_at",
        f"explode(array({bucket_expr}, {bucket_expr} + {quiet_micros})) AS slot",
    )
    joined_df = lookup_join(
        with_columns(events_df, slot=bucket_expr),
        checkpoint_with_metrics(periods_df),
        ["ip", "slot"],
    )
    return aggregate(
        joined_df.where(f"at >= opened_at AND at - opened_at < {quiet_micros}"),
        ["ip", "timestamp_micros(opened_at) AS received_at"],
        "min(if(at = opened_at, message_id, NULL)) AS message_id",
        "count(*) AS n_alerts",
        "max(score) AS max_score",
    )


def _find_notification_starts(alert_times: Measured, quiet_micros: int) -> DataFrame:
    """Return the distinct `(ip, at)` pairs at which a notification starts.

    Each start determines the next, but traversing that chain sequentially would put all alerts of
    a hot IP into one task. Pointer jumping traverses all chains with joins instead: each iteration
    doubles both the known prefix of a chain and the distance that every link spans.
    """
    unresolved_metric = "count_if(opens AND link IS NOT NULL) AS unfinished"
    steps = [
        checkpoint_with_metrics(
            _build_initial_links(alert_times, quiet_micros), unresolved_metric
        )
    ]
    while steps[-1].metrics["unfinished"]:
        steps.append(
            checkpoint_with_metrics(
                _apply_pointer_jumping(steps[-1]),
                unresolved_metric,
                store=checkpoint_as_table,
            )
        )
    return reduce(DataFrame.union, (step.frame.where(_IS_RESOLVED) for step in steps))


def _build_initial_links(alert_times: Measured, quiet_micros: int) -> DataFrame:
    """Link each alert time to the next notification start, assuming it is a start itself.

    An alert that follows a full quiet period without alerts always starts a notification, so it
    needs no incoming link and most chains terminate immediately.
    """
    # In descending time order, a marker row at the end of each quiet period finds the next alert.
    events_df = alert_times.frame.selectExpr(
        "ip", "at", f"explode(array(0L, {quiet_micros}L)) AS ahead"
    )
    next_alerts_df = with_preceding_aggregates(
        events_df,
        2 * alert_times.n_rows,
        ["ip", "-(at + ahead)", "ahead"],
        latest={"following": "if(ahead = 0, struct(ip, at), NULL)"},
    ).selectExpr(
        "ip", "at", "ahead", "if(following.ip = ip, following.at, NULL) AS following"
    )

    link_expr = f"if(following - at < {2 * quiet_micros}, following, NULL) AS link"
    links_df = next_alerts_df.where("ahead > 0").selectExpr("ip", "at", link_expr)
    short_gap_df = next_alerts_df.where(
        f"ahead = 0 AND following - at < {quiet_micros}"
    ).selectExpr("ip", "following AS at", "true AS crowded")
    return links_df.join(short_gap_df, ["ip", "at"], "left").selectExpr(
        "ip", "at", "link", "crowded IS NULL AS opens"
    )


def _apply_pointer_jumping(links: Measured) -> DataFrame:
    """Mark the targets of known starts as starts, and replace each link with its target's link.

    Resolved starts are dropped, as are non-start rows with no incoming link.
    """
    targets_df = aggregate(
        links.frame, ["ip", "link AS at"], "bool_or(opens) AS reached"
    )
    pending_df = links.frame.where(f"NOT ({_IS_RESOLVED})").join(
        targets_df, ["ip", "at"], "left"
    )
    next_links = links.select("ip", "link AS onward", "at AS link")
    pending_df = lookup_join(
        pending_df.where("opens OR reached IS NOT NULL"),
        next_links,
        ["ip", "link"],
        "left",
    )
    return pending_df.selectExpr(
        "ip", "at", "onward AS link", "opens OR reached AS opens"
    )
