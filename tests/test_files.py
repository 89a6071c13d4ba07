"""Tests for the text file, CSV and synthetic log sources."""

import gzip
from collections import Counter
from datetime import datetime, timedelta

import pytest

from strayhit.plans.loading import load_csv
from strayhit.plans.reports import analyze_lines
from strayhit.sources.csv_files import CsvTable, read_csv_records
from strayhit.sources.synthetic import generate_synthetic_lines
from strayhit.sources.text_files import append_log_files, number_lines, read_log_files
from tests.support import brute_force
from tests.support.made_up import EDGE_CASE_LINES, DEFAULT_TIME, line, quoted

EDGE_CASE_TEXTS = [" a ", "a,b", '"', 'a"b', "\\", '\\"', "#", "\x00", "é\t"]
EDGE_CASE_TEXTS += ["a\nb", "a\r\nb", "a\r", "\n"]


def test_lines_round_trip_through_plain_and_gzip_files(spark, tmp_path):
    rows = [
        (server_id, text) for server_id in (7, -1, None) for text in EDGE_CASE_LINES
    ]
    rows += [(8, "\ufeff"), (8, "\ufeff\ufeffx")]
    lines_df = spark.createDataFrame(rows, "server_id BIGINT, line STRING")
    append_log_files(lines_df, str(tmp_path))
    append_log_files(lines_df, str(tmp_path), compression="gzip")

    actual = number_lines(read_log_files(spark, str(tmp_path))).collect()
    expected = [
        (s, part) for s, text in rows if text is not None for part in text.split("\n")
    ]
    assert Counter((row.server_id, row.line) for row in actual) == Counter(expected * 2)
    assert len({(row.file_path, row.line_no) for row in actual}) == len(actual)


@pytest.mark.usefixtures("tiny_splits", "any_size")
def test_line_numbers_are_independent_of_splits_and_compression(
    spark, tmp_path, configure
):
    texts = ["x" * (n * 7 % 300 // 9) + "\r" * (n % 2) for n in range(200)]
    content = ("\ufeff" + "\n".join(texts)).encode()
    (tmp_path / "a.log").write_bytes(content)
    (tmp_path / "b.log.gz").write_bytes(gzip.compress(content))
    numbered_df = number_lines(read_log_files(spark, str(tmp_path)))
    configure({"spark.sql.files.maxPartitionBytes": "333"})
    expected = sorted([*enumerate(texts, 1)] * 2)
    assert sorted(numbered_df.select("line_no", "line").collect()) == expected


def test_server_filter_prunes_partitions(spark, tmp_path):
    # The other server's file is corrupted on purpose, so reading it would fail.
    for name in ("server_id=1/a.log", "server_id=2/a.log.gz"):
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text("not compressed")
    server_df = read_log_files(spark, str(tmp_path)).where("server_id = 1")
    assert number_lines(server_df).select("line_no", "line").collect() == [
        (1, "not compressed")
    ]


def test_anomalies_include_source_file_and_line_number(spark, tmp_path):
    anomalous_line = line(status=500) + " trailing\r"
    (tmp_path / "a.log").write_text("\n".join([line()] * 150))
    (tmp_path / "b.log.gz").write_bytes(
        gzip.compress(f"junk\n\n{anomalous_line}\n{line()}\n".encode())
    )
    (anomaly,) = analyze_lines(spark, str(tmp_path)).anomalies.collect()
    assert anomaly.file_path.endswith("/b.log.gz")
    assert (anomaly.line_no, anomaly.line) == (3, anomalous_line)


def read_records_by_file(spark, input_dir):
    records_by_file = {}
    for row in read_csv_records(spark, str(input_dir)).orderBy("record_id").collect():
        records_by_file.setdefault(row.file_name.rpartition("/")[2], []).append(
            row.csv_text
        )
    return records_by_file


@pytest.mark.usefixtures("tiny_splits", "any_size")
def test_multiline_records_are_reassembled_across_splits(spark, tmp_path):
    cells = [*EDGE_CASE_TEXTS, "\n\n", ',\n"', "x" * 300 + "\n" + "y" * 300]
    records = [
        "a,b",
        *(f"{quoted(a)},{quoted(b)}" for a in cells for b in ("\n", "", ",\n")),
    ]
    records += ["", 'stray"quote,1', "2,3", '4,"cut', "5,6", '"7","8\n"']
    single_column_records = ["a", *[quoted("\n")] * 3]
    (tmp_path / "narrow.csv").write_bytes("\n".join(single_column_records).encode())
    (tmp_path / "unix.csv").write_bytes("\n".join(records).encode())
    (tmp_path / "dos.csv.gz").write_bytes(
        gzip.compress("\r\n".join([*records, ""]).encode())
    )
    expected = {
        "unix.csv": records,
        "dos.csv.gz": records,
        "narrow.csv": single_column_records,
    }
    assert read_records_by_file(spark, tmp_path) == expected


@pytest.mark.parametrize("split_bytes", [5_000, 2**27])
def test_record_boundaries_depend_on_content_not_length(
    spark, tmp_path, configure, split_bytes
):
    unquoted_records = ["1,2,3"] * 5_000
    quoted_records = ['1,"2",3'] * 5_000
    long_cell = quoted("\n".join(["", "1,2,3", 'a "b"', "é"] * 5_000))
    # All but the first file are corrupted on purpose.
    files = {
        "long cell": ["a,b,c", f"1,{long_cell},{long_cell}", "4,5,6"],
        "too narrow": ["a,b,c", '1,"cut', *unquoted_records, '4,5,6"', '7,"8\n",9'],
        "quotes between": ["a,b,c", '1,2,"cut', *quoted_records, '4,5,6"'],
        "header of two lines": ['"a\n",b,c', '1,"x', 'y"', '1,"x\ny",3', '1,2,"cut'],
        "header ends in a quote": ['a,b,c"', "3"],
    }
    files = {name.replace(" ", "-"): records for name, records in files.items()}
    for name, records in files.items():
        (tmp_path / name).write_bytes("\n".join(records).encode())
    configure({"spark.sql.files.maxPartitionBytes": str(split_bytes)})
    assert read_records_by_file(spark, tmp_path) == files


def test_load_csv_detects_layout_from_each_file_header(spark, tmp_path):
    files = {
        "lines.csv": f"\ufeffline\n{quoted(line(status=201))}\nnonsense\n",
        "parsed.csv": f"status,request,datetime,ip\n202,GET /,{DEFAULT_TIME},b\n1,2\n",
        "features.csv": "ip,hour,day_of_week,status\nc,23,6,203\n",
        "other.csv": "x\n1\n",
    }
    (tmp_path / "in").mkdir()
    for name, text in files.items():
        (tmp_path / "in" / name).write_bytes(text.encode())

    result = load_csv(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    loaded = result.requests.read().select("layout", "hour", "status").collect()
    assert sorted(loaded) == [
        ("features", 23, 203),
        ("lines", 0, 201),
        ("parsed", 0, 202),
    ]
    rejected = dict(result.quarantine.read().select("outcome", "raw_record").collect())
    assert rejected == {"bad_value": "nonsense", "malformed": "1,2", "no_layout": "1"}


def test_csv_table_round_trip_preserves_values(spark, tmp_path):
    rows = [
        (index, text, 1 / (index + 3))
        for index, text in enumerate([*EDGE_CASE_TEXTS, "", None])
    ]
    table = CsvTable(
        spark, str(tmp_path / "table"), "id BIGINT, text STRING, score DOUBLE"
    )
    assert table.read().collect() == []
    table.overwrite(spark.createDataFrame(rows, table.schema))
    assert sorted(map(tuple, table.read().collect())) == rows


def test_synthetic_lines_are_valid_uniform_and_deterministic(spark):
    n, anchor = 20_000, datetime(2024, 3, 10, 12)
    rows = generate_synthetic_lines(spark, n, anchor=anchor).collect()
    entries = [
        brute_force.parse_entry(*brute_force.fields_of(row.line)) for row in rows
    ]
    assert [row.line_id for row in rows] == list(range(n))
    assert [row.line for row in rows] == [
        line(e["datetime"], e["status"], e["ip"], "GET /index.html HTTP/1.1")
        for e in entries
    ]

    ages = [(anchor - entry["datetime"]) // timedelta(seconds=1) for entry in entries]
    assert 0 <= min(ages) < 100 and 99_900 < max(ages) <= 100_000
    octets = [tuple(map(int, entry["ip"].split("."))) for entry in entries]
    assert all(set(column) == set(range(256)) for column in zip(*octets, strict=True))
    bucket_counts = Counter(
        (entry["status"], age > 50_000, ip[0] % 2, ip[3] % 2)
        for entry, age, ip in zip(entries, ages, octets, strict=True)
    )
    assert {bucket[0] for bucket in bucket_counts} == {200, 301, 404, 500}
    assert list(bucket_counts.values()) == pytest.approx([n / 32] * 32, rel=0.2)

    assert generate_synthetic_lines(spark, 50, anchor=anchor).collect() == rows[:50]
    assert (
        generate_synthetic_lines(spark, 50, seed=1, anchor=anchor).collect()
        != rows[:50]
    )
