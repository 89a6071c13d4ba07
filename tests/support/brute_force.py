"""Brute-force reference implementations that run row by row without Spark."""

import math
import re
from collections import defaultdict
from collections.abc import Iterable
from datetime import datetime, timedelta
from fractions import Fraction
from pathlib import Path

import pyarrow.parquet as pq

from tests.support.compare import Row

FEATURES = ("hour", "day_of_week", "status")

_LINE_PATTERN = re.compile(r'(\d+(?:\.\d+){3}) - - \[(.*?)\] "(.*?)" (\d+) -', re.ASCII)
_TIME_PATTERN = re.compile(
    r"(\d\d?/\w{3}/\d{4}(?::\d\d?){3})(?: | Z| ([+-])(\d\d):?([0-5]\d))?", re.ASCII
)


def fields_of(line: str | None) -> tuple[str, ...] | None:
    """Extract the raw IP, timestamp, request and status, or return None if the line does not match."""
    match = _LINE_PATTERN.match(line or "")
    return match and match.groups()


def parse_time(text: str | None) -> Row | None:
    """Parse a log timestamp into its derived columns, or return None if it is invalid."""
    match = _TIME_PATTERN.fullmatch(text or "")
    if not match:
        return None
    local_time_str, sign, hours, minutes = match.groups()
    try:
        local_time = datetime.strptime(local_time_str, "%d/%b/%Y:%H:%M:%S")
    except ValueError:
        return None
    offset = int(f"{sign}1") * (int(hours) * 60 + int(minutes)) if sign else 0
    if abs(offset) > 18 * 60 or not 1900 <= local_time.year <= 2200:
        return None
    return {
        "datetime": local_time - timedelta(minutes=offset),
        "local_time": local_time,
        "offset_minutes": offset,
        "log_date": local_time.date(),
        "hour": local_time.hour,
        "day_of_week": local_time.weekday(),
    }


def parse_entry(
    ip: str | None, time: str | None, request: str | None, status: str | None
) -> Row | None:
    """Parse raw fields into a typed entry, or return None if the timestamp or status is invalid."""
    time_fields = parse_time(time)
    if time_fields and re.fullmatch("[0-9]+", status or "") and int(status) < 2**63:
        return {**time_fields, "ip": ip, "request": request, "status": int(status)}
    return None


def split_csv_records(lines: list[str]) -> dict[int, str]:
    """Assemble a file's lines sequentially into CSV records, keyed by starting line number."""

    def count_fields(text: str) -> int | None:
        field_pattern = r'(?:"(?:[^"]++|"")*+"|[^,"\r\n]*+),'
        text += ","
        return (
            len(re.findall(field_pattern, text))
            if re.fullmatch(f"(?:{field_pattern})++", text)
            else None
        )

    records, start = {}, 0
    has_unbalanced_quotes = [text.count('"') % 2 for text in lines]
    while start < len(lines):
        end_candidates = (
            i for i in range(start + 1, len(lines)) if has_unbalanced_quotes[i]
        )
        end = next(end_candidates, start) if has_unbalanced_quotes[start] else start
        record = "\n".join(lines[start : end + 1]).removesuffix("\r")
        if not count_fields(record) or count_fields(record) != count_fields(
            records.get(1, record)
        ):
            end = start
            record = lines[start].removesuffix("\r")
        records[start + 1], start = record, end + 1
    return records


def read_entries(data_dir: str, table: str = "access_lines") -> list[Row]:
    """Read a table's valid rows, merging the source columns with the parsed fields."""
    entries = []
    for row in pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist():
        for name in row.keys() & {"received_at", "exported_at"}:
            row[name] = row[name].replace(tzinfo=None)
        if table == "request_records":
            fields = row["ip"], row["datetime"], row["request"], row["status"]
        else:
            fields = fields_of(
                row["line"] if "line" in row else _decode(row["payload"])
            )
        if entry := fields and parse_entry(*fields):
            entries.append(row | entry)
    return entries


def _decode(payload: bytes | None) -> str | None:
    try:
        return (payload or b"").decode()
    except UnicodeDecodeError:
        return None


def group_rows(rows: Iterable[Row], *keys: str) -> dict[tuple, list[Row]]:
    """Group rows by the key columns, preserving input order."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def average_path(size: int) -> float:
    """Return the expected path length of an unsuccessful binary tree search among `size` keys."""
    if size <= 2:
        return size - 1
    return 2 * (math.log(size - 1) + 0.5772156649) - 2 * (size - 1) / size


class ReferenceScorer:
    """Scores rows by traversing an isolation forest stored as a node table."""

    def __init__(self, nodes: list[Row], features: tuple[str, ...] = FEATURES) -> None:
        self.features = features
        trees = group_rows(nodes, "tree_id").values()
        self.trees = [{node["node_id"]: node for node in tree} for tree in trees]
        self._known: dict[tuple, float] = {}

    def mean_path(self, row: Row) -> float:
        """Return the row's mean path length across all trees."""
        vector = tuple(row[name] for name in self.features)
        if vector not in self._known:
            path_lengths = [self._path(tree, row) for tree in self.trees]
            self._known[vector] = math.fsum(path_lengths) / len(path_lengths)
        return self._known[vector]

    def score(self, row: Row) -> float:
        """Return the row's anomaly score."""
        expected_path_length = average_path(self.trees[0][1]["size"])
        return (
            2 ** (-self.mean_path(row) / expected_path_length)
            if expected_path_length
            else 0.5
        )

    def label(
        self, rows: list[Row], training_rows: list[Row], contamination: float = 0.01
    ) -> list[Row]:
        """Add the score, the cutoff computed from `training_rows`, and the anomaly label."""
        threshold = cutoff([self.score(row) for row in training_rows], contamination)
        scored_rows = [
            row | {"score": self.score(row), "cutoff": threshold} for row in rows
        ]
        return [
            row | {"anomaly": -1 if row["score"] > threshold else 1}
            for row in scored_rows
        ]

    @staticmethod
    def _path(tree: dict[int, Row], row: Row) -> float:
        node = tree[1]
        while node["feature"]:
            node = tree[
                2 * node["node_id"] + (float(row[node["feature"]]) > node["split"])
            ]
        return node["depth"] + average_path(node["size"])


def cutoff(scores: list[float], contamination: float) -> float:
    """Return the linearly interpolated `1 - contamination` quantile."""
    sorted_scores = sorted(scores)
    position = (1 - Fraction(str(contamination))) * (len(sorted_scores) - 1)
    low = sorted_scores[math.floor(position)]
    high = sorted_scores[math.ceil(position)]
    return low + float(position % 1) * (high - low)


def filter_flagged(rows: Iterable[Row]) -> list[Row]:
    """Return the rows labelled as anomalies."""
    return [row for row in rows if row["anomaly"] == -1]


def reference_throttle_alerts(alerts: list[Row], quiet_seconds: int = 900) -> list[Row]:
    """Throttle alerts per IP address, processing them in arrival order."""
    result = []
    sorted_alerts = sorted(
        alerts, key=lambda alert: (alert["received_at"], alert["message_id"])
    )
    for ip_alerts in group_rows(sorted_alerts, "ip").values():
        suppressed_until = datetime.min
        for alert in ip_alerts:
            if alert["received_at"] >= suppressed_until:
                suppressed_until = alert["received_at"] + timedelta(
                    seconds=quiet_seconds
                )
                first_alert = {
                    name: alert[name] for name in ("message_id", "ip", "received_at")
                }
                result.append(first_alert | {"n_alerts": 0, "max_score": 0.0})
            result[-1]["n_alerts"] += 1
            result[-1]["max_score"] = max(result[-1]["max_score"], alert["score"])
    return result
