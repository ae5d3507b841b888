"""Queries over raw sensor polls."""

from pyspark.sql import DataFrame, SparkSession

from rotorwake.jobs.chains import polls_to_series, polls_to_summary
from rotorwake.jobs.publishing import publish_polls
from rotorwake.jobs.recording import record_logs, record_logs_until_stop
from rotorwake.plans.data_folder import LABELS, POLLS, table_path
from rotorwake.storage import create_scratch_dir


def record_flight_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each poll to its run's CSV log and return the 22-column log rows."""
    return record_logs(
        spark,
        table_path(data_dir, POLLS),
        create_scratch_dir(spark, "logs"),
        keep_rows=True,
    )


def record_logs_with_auto_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stop reason and time of each run's recording, given a 120 s time limit and the landing rule."""
    return record_logs_until_stop(
        spark, table_path(data_dir, POLLS), create_scratch_dir(spark, "logs")
    )


def recorded_polls_to_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the logging pipeline end to end: write polls to CSV, upload the files, read them back and summarise."""
    scratch_dir = create_scratch_dir(spark, "chain")
    return polls_to_summary(
        spark,
        table_path(data_dir, POLLS),
        f"{scratch_dir}/logs",
        f"{scratch_dir}/store",
    )


def publish_live_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON events that each run publishes until it reaches both 60 s and 120 events."""
    return publish_polls(
        spark, table_path(data_dir, POLLS), f"{create_scratch_dir(spark, 'live')}/topic"
    )


def live_polls_to_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live pipeline end to end (polls, events, windows, CSV folder) and return labelled chart series."""
    scratch_dir = create_scratch_dir(spark, "chain")
    polls_path = table_path(data_dir, POLLS)
    labels_path = table_path(data_dir, LABELS)
    return polls_to_series(
        spark,
        polls_path,
        f"{scratch_dir}/topic",
        f"{scratch_dir}/windows",
        labels_path=labels_path,
    )
