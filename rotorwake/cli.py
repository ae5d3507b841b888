"""Command-line interface. Each job is a subcommand whose options are derived from the job's parameters."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import NoneType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from rotorwake.jobs import archive, chains, charts, logs, publishing, recording, topic
from rotorwake.plans.catalogue import get_named_queries
from rotorwake.session import build_session
from rotorwake.sinks.tables import preview, write_table
from rotorwake.streaming import alerts, drones, progress, replay, windows
from rotorwake.streaming import logs as log_streams
from rotorwake.streaming.publishing import start_publishing
from rotorwake.streaming.recording import start_recording
from rotorwake.streaming.running import wait_for


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a named query against a directory containing the standard tables."""
    return get_named_queries()[name](spark, data_dir)


# Report commands print their result by default.
REPORTS = (
    query,
    logs.list_log_files,
    logs.list_headers,
    charts.check_folders,
    charts.chart_series,
    charts.chart_segments,
    charts.draw_charts,
    chains.polls_to_series,
)
JOBS = (
    logs.summarise_logs,
    logs.harmonise_logs,
    logs.quarantine_logs,
    logs.upload_logs,
    archive.merge_logs,
    archive.mask_archive,
    archive.export_archive,
    recording.record_logs,
    recording.record_logs_until_stop,
    publishing.replay_logs,
    publishing.publish_polls,
    topic.aggregate_topic,
    topic.decode_topic,
    topic.capture_topic,
    topic.quarantine_topic,
    topic.backfill_windows,
    charts.compact_windows,
    chains.polls_to_summary,
    chains.logs_to_windows,
    replay.replay_in_batches,
    progress.monitor_window_averages,
)
STREAMS = (
    start_recording,
    start_publishing,
    windows.start_window_averages,
    windows.start_closed_windows,
    windows.start_catch_up,
    drones.start_deduplication,
    drones.start_latest_status,
    drones.start_sessions,
    alerts.start_landing_alerts,
    alerts.start_battery_alerts,
    log_streams.start_log_ingest,
    log_streams.start_running_summary,
)


def _make_optional_converter(
    convert: Callable[[str], object],
) -> Callable[[str], object]:
    def value_or_none(text: str) -> object:
        return None if text == "none" else convert(text)

    return value_or_none


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, **options
) -> None:
    annotation = parameter.annotation
    if annotation is bool:
        options["action"] = argparse.BooleanOptionalAction
    elif get_origin(annotation) is Sequence:
        options["nargs"] = "+"
    else:
        options["type"] = (
            _make_optional_converter(get_args(annotation)[0])
            if NoneType in get_args(annotation)
            else annotation
        )
    if parameter.default is parameter.empty:
        options["required"] = True
    else:
        options |= {"default": parameter.default, "help": "default: %(default)s"}
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **options)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, deriving subcommands and options from the job signatures."""
    parser = argparse.ArgumentParser(
        "rotorwake", description="Drone telemetry analytics on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has set it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in (*REPORTS, *JOBS, *STREAMS):
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=docstring.splitlines()[0],
            description=docstring,
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            is_query_name = job is query and parameter.name == "name"
            _add_option(
                subparser,
                parameter,
                **({"choices": list(get_named_queries())} if is_query_name else {}),
            )
        if job not in STREAMS:
            default_rows = 20 if job in REPORTS else 0
            subparser.add_argument(
                "--show",
                type=int,
                default=default_rows,
                metavar="N",
                help="print N rows of the result",
            )
            subparser.add_argument(
                "--save", metavar="PATH", help="write the result as a Parquet table"
            )
    return parser


class _ErrorFlag(logging.Handler):
    """Logging handler that tracks whether a job has logged an error."""

    raised = False

    def emit(self, record: logging.LogRecord) -> None:
        self.raised = True


def _execute(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job, then await termination (streaming) or save and show the result as requested (batch)."""
    job = args.job
    result = job(
        spark,
        **{
            parameter.name: getattr(args, parameter.name)
            for parameter in _get_job_parameters(job)
        },
    )
    if job in STREAMS:
        wait_for(result)
        return
    if args.save:
        result = write_table(result, args.save)
    if args.show:
        preview(result, args.show)


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a parsed command. Return exit code 1 if the job logged an error, such as unusable input, else 0."""
    logger = logging.getLogger("rotorwake")
    error_flag = _ErrorFlag(logging.ERROR)
    logger.addHandler(error_flag)
    try:
        _execute(spark, args)
    finally:
        logger.removeHandler(error_flag)
    return int(error_flag.raised)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in its own Spark session and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("rotorwake").setLevel(logging.INFO)
    with build_session(args.master) as spark:
        return run(spark, args)
