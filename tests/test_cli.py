"""End-to-end CLI tests, from input files to output tables."""

import pytest

from strayhit.cli import main
from tests.support.made_up import line, quoted

LINES = [line()] * 99 + [line(status=500, ip="10.6.6.6")]


@pytest.fixture
def folder_of(tmp_path):
    def write_input_dir(dir_name, lines):
        (tmp_path / dir_name).mkdir()
        (tmp_path / dir_name / "file").write_text("\n".join(lines))
        return str(tmp_path / dir_name)

    return write_input_dir


@pytest.mark.parametrize(
    ("command", "texts", "flags"),
    [
        ("analyze", LINES, ["--strict"]),
        ("analyze", [text[:-1] + "512" for text in LINES], ["--grammar", "wide"]),
        ("csv", ["line", *map(quoted, LINES)], []),
    ],
)
def test_reports_detect_anomalous_request(
    spark, tmp_path, capsys, folder_of, command, texts, flags
):
    main([command, folder_of("logs", texts), str(tmp_path / "out"), *flags])
    assert "1 of 100 requests are unusual" in capsys.readouterr().out
    anomalies_df = spark.read.parquet(str(tmp_path / "out" / "anomalies"))
    assert [row.ip for row in anomalies_df.collect()] == ["10.6.6.6"]


def test_demo_processes_1000_lines(spark, tmp_path):
    main(["demo", str(tmp_path), "--format", "csv"])
    weekday_counts = spark.read.csv(
        str(tmp_path / "weekday_counts"), header=True
    ).collect()
    assert sum(int(row.n) for row in weekday_counts) == 1_000


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize("mode", ["daily refit", "history", "retraining"])
def test_monitor_prints_alerts(tmp_path, capsys, folder_of, mode):
    flags = [] if mode == "daily refit" else ["--history", folder_of("history", LINES)]
    flags += ["--retrain", "1 hour"] if mode == "retraining" else []
    main(["monitor", folder_of("logs", LINES), str(tmp_path / "out"), "--once", *flags])
    stdout = capsys.readouterr().out
    assert "10.6.6.6" in stdout and "10.0.0.1" not in stdout


def test_rejects_invalid_settings_before_starting_spark(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["demo", str(tmp_path), "--contamination", "0.9"])
    assert "at most 0.5" in capsys.readouterr().err
