"""Test the command-line interface."""

import pytest

from rotorwake import cli
from rotorwake.plans.data_folder import MESSAGES, table_path
from rotorwake.schemas import MESSAGE_SCHEMA
from rotorwake.streaming.drones import read_latest_status
from tests.building import BASE_EPOCH_S, message, save, write_files


def parse_cli_args(*argv):
    return cli.build_parser().parse_args([str(arg) for arg in argv])


def test_options_use_job_types_and_defaults():
    required_args = (
        "record-logs-until-stop",
        "--polls-path",
        "p",
        "--output-folder",
        "o",
    )
    args = parse_cli_args(
        *required_args,
        "--time-limit-s",
        "none",
        "--no-stop-when-landed",
        "--hold-s",
        "2",
    )
    assert (args.time_limit_s, args.stop_when_landed) == (None, False)
    assert (args.hold_s, args.max_height_cm) == (2.0, 5.0)
    assert parse_cli_args("chart-series", "--folders", "a", "b").folders == ["a", "b"]


@pytest.mark.parametrize(
    "words",
    [("aggregate-topic",), ("query", "--name", "unknown", "--data-dir", "d"), ()],
)
def test_rejects_missing_or_invalid_arguments(words):
    with pytest.raises(SystemExit):
        parse_cli_args(*words)


def test_runs_batch_job(spark, small_data, tmp_path):
    source = table_path(small_data, MESSAGES)
    cli.run(
        spark,
        parse_cli_args(
            "aggregate-topic",
            "--source",
            source,
            "--output-path",
            tmp_path,
            "--single-file",
        ),
    )
    assert len(list(tmp_path.glob("part-*.csv"))) == 1


@pytest.mark.parametrize(
    ("body", "status"),
    [
        ("start_time,avg_yaw\n2024-11-03T06:00:00Z,1\n", 0),
        ("begin,avg_yaw\n", 1),
        (None, 1),
    ],
)
def test_chart_series_fails_on_invalid_folder(spark, tmp_path, body, status):
    folder = write_files(tmp_path, {"part-0.csv": body} if body else {"_SUCCESS": ""})
    assert (
        cli.run(spark, parse_cli_args("chart-series", "--folders", folder, "--show", 0))
        == status
    )


def test_replay_fails_without_csv_files(spark, tmp_path):
    assert (
        cli.run(
            spark,
            parse_cli_args(
                "replay-logs", "--log-path", tmp_path, "--target", tmp_path / "topic"
            ),
        )
        == 1
    )


def test_named_query_prints_and_saves_results(spark, small_data, tmp_path, capsys):
    cli.run(
        spark,
        parse_cli_args(
            "query",
            "--name",
            "cadence_report",
            "--data-dir",
            small_data,
            "--save",
            tmp_path,
        ),
    )
    assert (
        "median_gap_s" in capsys.readouterr().out
        and not spark.read.parquet(str(tmp_path)).isEmpty()
    )


def test_awaits_streaming_job_termination(spark, tmp_path):
    save(
        [message(0, {"timestamp": BASE_EPOCH_S})],
        MESSAGE_SCHEMA,
        tmp_path / "topic" / "0.parquet",
    )
    path_args = (
        "--source",
        tmp_path / "topic",
        "--output-path",
        tmp_path / "out",
        "--checkpoint-path",
        tmp_path / "state",
    )
    cli.run(spark, parse_cli_args("start-latest-status", *path_args))
    assert read_latest_status(spark, f"{tmp_path}/out").count() == 1
