"""Gateway exports, in which a request reappears whenever it is repeated or corrected."""

from pyspark.sql import DataFrame

from strayhit.operators.frames import aggregate

# The greatest version in this order wins. It covers every column, so arrival order never matters.
VERSION_ORDER = ("exported_at", "status", "datetime", "local_time", "ip", "request")


def latest_versions(exports: DataFrame, *derived: str) -> DataFrame:
    """Keep one row per `request_id` of typed exports, with the `derived` columns of that row.

    Being an aggregate, this collapses the copies of a request before the shuffle.
    """
    winner = f"max(struct({', '.join([*VERSION_ORDER, *derived])})) AS winner"
    return aggregate(exports, ["request_id"], winner).select("request_id", "winner.*")
