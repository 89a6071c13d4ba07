"""Find unusual requests in web access logs."""

import argparse
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from strayhit.forest import DEFAULT_CONTAMINATION, DEFAULT_FOREST, ForestSettings
from strayhit.forest.settings import validate_contamination
from strayhit.operators.grammars import DEFAULT_GRAMMAR, WIDE_GRAMMAR, LineGrammar
from strayhit.operators.parsing import ParseOptions, parse_lines
from strayhit.plans.reports import (
    TABLE_FORMATS,
    Report,
    analyze_csv,
    analyze_lines,
    analyze_synthetic,
)
from strayhit.session import build_session
from strayhit.sources.streams import MAX_BATCH_BYTES, stream_log_files
from strayhit.sources.synthetic import DEFAULT_LINE_COUNT
from strayhit.sources.tables import PartitionValue
from strayhit.sources.text_files import read_log_files
from strayhit.streaming.job import StreamJob
from strayhit.streaming.monitors import AlertMonitor
from strayhit.streaming.refit import BatchRefitMonitor
from strayhit.streaming.retraining import RetrainingMonitor

GRAMMARS = {"default": DEFAULT_GRAMMAR, "wide": WIDE_GRAMMAR}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        validate_contamination(args.contamination)
        args.settings = ForestSettings(args.trees, args.sample_size, args.seed)
    except ValueError as error:
        parser.error(str(error))
    if getattr(args, "retrain", None) and not args.history:
        parser.error("--retrain needs --history")
    spark = build_session()
    spark.sparkContext.setLogLevel(args.log_level)
    args.run(spark, args)


def _run_analyze(spark: SparkSession, args: argparse.Namespace) -> None:
    options = ParseOptions(args.grammar, strict=args.strict)
    _publish_report(
        analyze_lines(spark, args.logs, args.contamination, args.settings, options),
        args,
    )


def _run_analyze_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    _publish_report(
        analyze_csv(spark, args.logs, args.contamination, args.settings), args
    )


def _run_demo(spark: SparkSession, args: argparse.Namespace) -> None:
    report = analyze_synthetic(
        spark, args.lines, args.seed, args.anchor, args.contamination, args.settings
    )
    _publish_report(report, args)


def _run_monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    monitor = _create_monitor(spark, args)
    log_stream = stream_log_files(spark, args.logs, max_bytes=args.batch_bytes)
    if args.once:
        monitor.catch_up(log_stream)
    elif isinstance(monitor, RetrainingMonitor):
        with monitor.running(log_stream, args.interval, args.retrain):
            spark.streams.awaitAnyTermination()
    else:
        monitor.start(log_stream, args.interval).awaitTermination()


def _create_monitor(
    spark: SparkSession, args: argparse.Namespace
) -> StreamJob | RetrainingMonitor:
    options = ParseOptions(args.grammar)
    monitor_kwargs = {
        "options": options,
        "contamination": args.contamination,
        "settings": args.settings,
        "on_alert": _show_alerts,
    }
    if not args.history:
        return BatchRefitMonitor(spark, args.output, **monitor_kwargs)
    history_df = parse_lines(read_log_files(spark, args.history), options)
    monitor_cls = RetrainingMonitor if args.retrain else AlertMonitor
    return monitor_cls(spark, args.output, history_df, **monitor_kwargs)


def _publish_report(report: Report, args: argparse.Namespace) -> None:
    anomalies_df = report.write(args.output, args.format)["anomalies"].read()
    print(f"{anomalies_df.count()} of {report.detection.n_rows} requests are unusual.")
    anomalies_df.orderBy("score", ascending=False).show(truncate=False)
    print(f"The full list and the chart tables are in {args.output}")


def _show_alerts(alerts: DataFrame, batch: PartitionValue) -> None:
    print(f"Alerts of batch {batch}:")
    alerts.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    logs_parser = argparse.ArgumentParser(add_help=False)
    logs_parser.add_argument("logs", help="folder to read, including its subfolders")

    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("output", help="folder to write below")
    common_parser.add_argument(
        "--contamination",
        type=float,
        default=DEFAULT_CONTAMINATION,
        help="share of requests to flag (default: %(default)s)",
    )
    common_parser.add_argument("--trees", type=int, default=DEFAULT_FOREST.trees)
    common_parser.add_argument(
        "--sample-size", type=int, default=DEFAULT_FOREST.sample_size
    )
    common_parser.add_argument("--seed", type=int, default=DEFAULT_FOREST.seed)
    common_parser.add_argument(
        "--log-level", default="ERROR", help="of Spark (default: %(default)s)"
    )

    report_parser = argparse.ArgumentParser(add_help=False)
    report_parser.add_argument("--format", choices=TABLE_FORMATS, default="parquet")

    grammar_parser = argparse.ArgumentParser(add_help=False)
    grammar_parser.add_argument(
        "--grammar",
        type=lambda text: GRAMMARS.get(text) or LineGrammar(text),
        default="default",
        help="'default', 'wide', or a regular expression with groups for ip, time, request, status",
    )

    parser = argparse.ArgumentParser(prog="strayhit", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    analyze_parser = subparsers.add_parser(
        "analyze",
        parents=[logs_parser, common_parser, report_parser, grammar_parser],
        help="report on plain or gzip log files",
    )
    analyze_parser.add_argument(
        "--strict", action="store_true", help="fail on a bad time or status"
    )
    analyze_parser.set_defaults(run=_run_analyze)

    csv_parser = subparsers.add_parser(
        "csv",
        parents=[logs_parser, common_parser, report_parser],
        help="report on CSV exports",
    )
    csv_parser.set_defaults(run=_run_analyze_csv)

    demo_parser = subparsers.add_parser(
        "demo", parents=[common_parser, report_parser], help="report on random lines"
    )
    demo_parser.add_argument("--lines", type=int, default=DEFAULT_LINE_COUNT)
    demo_parser.add_argument(
        "--anchor", type=datetime.fromisoformat, help="latest time (default: now)"
    )
    demo_parser.set_defaults(run=_run_demo)

    monitor_parser = subparsers.add_parser(
        "monitor",
        parents=[logs_parser, common_parser, grammar_parser],
        help="alert on log files as they arrive",
    )
    monitor_parser.add_argument(
        "--history", help="log files to fit on (default: refit on each batch)"
    )
    monitor_parser.add_argument(
        "--retrain", help="with --history: time between refits, e.g. '1 hour'"
    )
    monitor_parser.add_argument(
        "--interval", default="10 seconds", help="time between batches"
    )
    monitor_parser.add_argument(
        "--batch-bytes",
        type=int,
        default=MAX_BATCH_BYTES,
        help="most bytes of files in one batch (default: %(default)s)",
    )
    monitor_parser.add_argument(
        "--once", action="store_true", help="stop after catching up"
    )
    monitor_parser.set_defaults(run=_run_monitor)
    return parser
