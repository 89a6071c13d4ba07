"""Count tables, updated incrementally per delivery or aggregated across sources."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from strayhit.functions.sql_text import date_literals
from strayhit.operators.frames import aggregate, count_by
from strayhit.operators.parsing import (
    DEFAULT_PARSE_OPTIONS,
    FEATURES,
    ParseOptions,
    parse_lines,
)
from strayhit.sources.versioned import VersionedTable

_GROUP_KEYS = ("log_date", "hour", "status", "day_of_week")
_COUNT_SCHEMA = (
    "log_date DATE, hour INT, status BIGINT, day_of_week INT,"
    " n BIGINT, n_deliveries BIGINT, last_collected_on DATE"
)


class TrafficCounts:
    """Persistent counts per date, hour and status, used to build charts and fit forests.

    A *delivery* is all lines with the same `collected_on`. A merge rewrites the affected monthly
    partitions and commits them atomically with the list of merged deliveries. Each delivery is thus
    counted exactly once even if a run is interrupted, and readers never see a partial merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        options: ParseOptions = DEFAULT_PARSE_OPTIONS,
    ) -> None:
        self._options = options
        self._counts = VersionedTable(spark, f"{folder}/counts", _COUNT_SCHEMA)

    def merge(self, lines: DataFrame) -> list[date]:
        """Merge the new deliveries in `lines` and return their dates. Each must be complete."""
        merged_dates = set(self._counts.version().notes.get("deliveries", ()))
        new_dates = [
            day for day in list_delivery_dates(lines) if str(day) not in merged_dates
        ]
        if new_dates:
            entries = parse_lines(
                lines.where(f"collected_on IN ({date_literals(new_dates)})"),
                self._options,
            )
            merged_dates.update(map(str, new_dates))
            self._counts.merge(
                _aggregate_deliveries(entries), _add_up, deliveries=sorted(merged_dates)
            )
        return new_dates

    def read(self) -> DataFrame:
        """Read the counts of all merged deliveries."""
        return self._counts.read().drop("part")

    def read_feature_counts(self) -> DataFrame:
        """Return the count table for `Detection` and the charts, without rescanning raw lines."""
        return aggregate(self.read(), FEATURES, "sum(n) AS n")


def list_delivery_dates(lines: DataFrame) -> list[date]:
    """Collect the distinct `collected_on` dates in ascending order (at most one row per day)."""
    return sorted(
        row.collected_on for row in lines.select("collected_on").distinct().collect()
    )


def _aggregate_deliveries(entries: DataFrame) -> DataFrame:
    return count_by(entries, [*_GROUP_KEYS, "collected_on"]).selectExpr(
        *_GROUP_KEYS,
        "n",
        "1L AS n_deliveries",
        "collected_on AS last_collected_on",
        "year(log_date) * 100L + month(log_date) AS part",
    )


def _add_up(counts: DataFrame) -> DataFrame:
    return aggregate(
        counts,
        [*_GROUP_KEYS, "part"],
        "sum(n) AS n",
        "sum(n_deliveries) AS n_deliveries",
        "max(last_collected_on) AS last_collected_on",
    )


def count_across_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count each feature vector per source as `n_<source>`, and over all sources as `n`."""
    tagged_dfs = (
        df.selectExpr(*FEATURES, f"'{name}' AS source") for name, df in sources.items()
    )
    return aggregate(
        reduce(DataFrame.union, tagged_dfs),
        FEATURES,
        *(f"count_if(source = '{name}') AS n_{name}" for name in sources),
        "count(*) AS n",
    )
