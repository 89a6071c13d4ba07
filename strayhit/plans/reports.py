"""Batch analysis that reports anomalous requests and traffic charts from logs."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from strayhit.forest import (
    DEFAULT_CONTAMINATION,
    DEFAULT_FOREST,
    Detection,
    ForestSettings,
)
from strayhit.forest.settings import validate_contamination
from strayhit.operators.charts import density_chart, histogram_chart, weekday_chart
from strayhit.operators.csv_logs import parse_records
from strayhit.operators.parsing import (
    DEFAULT_PARSE_OPTIONS,
    FEATURES,
    ParseOptions,
    parse_lines,
)
from strayhit.sources.csv_files import CsvTable, read_csv_records
from strayhit.sources.synthetic import DEFAULT_LINE_COUNT, generate_synthetic_lines
from strayhit.sources.tables import Table
from strayhit.sources.text_files import number_lines, read_log_files
from strayhit.storage import checkpoint_as_table

TABLE_FORMATS = {"parquet": Table, "csv": CsvTable}
TRACE_COLUMNS = (
    "file_path",
    "server_id",
    "line_no",
    "line",
    "ip",
    "datetime",
    "request",
)


@dataclass(frozen=True)
class Report:
    """Log entries and the detection fitted on them.

    Predictions match those of a forest fitted on standardized features; see `build_trees` for why
    no scaling pass is needed.
    """

    entries: DataFrame
    detection: Detection

    @classmethod
    def of(
        cls,
        entries: DataFrame,
        contamination: float = DEFAULT_CONTAMINATION,
        settings: ForestSettings = DEFAULT_FOREST,
    ) -> "Report":
        """Build a report. Entries are checkpointed to avoid reparsing, so pass only needed columns."""
        validate_contamination(contamination)
        checkpointed = checkpoint_as_table(entries)
        return cls(
            checkpointed,
            Detection.of_rows(checkpointed, FEATURES, contamination, settings),
        )

    @property
    def labelled(self) -> DataFrame:
        """All entries with `score`, `cutoff` and `anomaly` columns."""
        return self.detection.label(self.entries)

    @property
    def anomalies(self) -> DataFrame:
        """The labelled entries that score strictly above the cutoff."""
        return self.detection.anomalies(self.entries)

    @property
    def charts(self) -> dict[str, DataFrame]:
        """The hour histogram, hour density and weekday counts of all entries, keyed by name."""
        counts = self.detection.counts.frame
        return {
            "hour_histogram": histogram_chart(counts),
            "hour_density": density_chart(counts),
            "weekday_counts": weekday_chart(counts),
        }

    def write(self, output_dir: str, file_format: str = "parquet") -> dict[str, Table]:
        """Write `anomalies` and the charts under `output_dir`, overwriting any previous output."""
        spark = self.entries.sparkSession
        # Rebalance to avoid many small files, since each task produces only a few anomalies.
        outputs = {"anomalies": self.anomalies.hint("rebalance"), **self.charts}
        tables = {
            name: TABLE_FORMATS[file_format](
                spark, f"{output_dir}/{name}", df.schema.toNullable().toDDL()
            )
            for name, df in outputs.items()
        }
        write_table = inheritable_thread_target(spark)(
            lambda name: tables[name].overwrite(outputs[name])
        )
        with ThreadPoolExecutor(len(tables)) as pool:
            list(pool.map(write_table, tables))
        return tables


def analyze_lines(
    spark: SparkSession,
    source: DataFrame | str,
    contamination: float = DEFAULT_CONTAMINATION,
    settings: ForestSettings = DEFAULT_FOREST,
    options: ParseOptions = DEFAULT_PARSE_OPTIONS,
) -> Report:
    """Analyse a DataFrame of `line_id` and `line`, or a directory of plain or gzip log files.

    Files have no line ids, so their anomalies include `file_path`, `line_no` and the raw `line`.
    This requires parsing the files twice, which is cheaper than checkpointing every line.
    """
    if isinstance(source, DataFrame):
        entries = parse_lines(source, options).select("line_id", "ip", *FEATURES)
        return Report.of(entries, contamination, settings)
    validate_contamination(contamination)
    entries = parse_lines(number_lines(read_log_files(spark, source)), options)
    traceable_entries = entries.select(*TRACE_COLUMNS, *FEATURES)
    return Report(
        traceable_entries,
        Detection.of_rows(traceable_entries, FEATURES, contamination, settings),
    )


def analyze_csv(
    spark: SparkSession,
    source: DataFrame | str,
    contamination: float = DEFAULT_CONTAMINATION,
    settings: ForestSettings = DEFAULT_FOREST,
) -> Report:
    """Analyse raw CSV records, from a DataFrame or a directory, across all files and layouts."""
    records = (
        source if isinstance(source, DataFrame) else read_csv_records(spark, source)
    )
    entries = parse_records(records).select("record_id", "file_name", "ip", *FEATURES)
    return Report.of(entries, contamination, settings)


def analyze_synthetic(
    spark: SparkSession,
    n_lines: int = DEFAULT_LINE_COUNT,
    seed: int = DEFAULT_FOREST.seed,
    end_time: datetime | None = None,
    contamination: float = DEFAULT_CONTAMINATION,
    settings: ForestSettings = DEFAULT_FOREST,
) -> Report:
    """Generate `n_lines` synthetic log lines up to `end_time`, then parse and analyse them."""
    entries = parse_lines(generate_synthetic_lines(spark, n_lines, seed, end_time))
    return Report.of(
        entries.select("line_id", "line", *FEATURES), contamination, settings
    )
