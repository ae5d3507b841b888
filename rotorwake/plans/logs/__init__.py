"""Queries over the ground stations' log folders."""

from pyspark.sql import DataFrame, SparkSession

from rotorwake.jobs.archive import merge_logs
from rotorwake.jobs.chains import logs_to_windows
from rotorwake.jobs.logs import (
    harmonise_logs,
    list_headers,
    list_log_files,
    quarantine_logs,
    summarise_logs,
    upload_logs,
)
from rotorwake.jobs.publishing import replay_logs
from rotorwake.plans.data_folder import ARCHIVE, LOG_FILES, table_path
from rotorwake.storage import create_scratch_dir


def flight_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise height, speed and yaw across all CSV logs, regardless of header version."""
    return summarise_logs(spark, table_path(data_dir, LOG_FILES))


def harmonise_flight_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise logs from all five header versions into one typed table."""
    return harmonise_logs(
        spark, table_path(data_dir, LOG_FILES), create_scratch_dir(spark, "harmonised")
    )


def log_header_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct CSV header with its data volume and its differences from the current schema."""
    return list_headers(spark, table_path(data_dir, LOG_FILES))


def log_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file in the log folders with its type, flight, size, record count and status."""
    return list_log_files(spark, table_path(data_dir, LOG_FILES))


def quarantine_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid log records, each with its first validation error."""
    return quarantine_logs(
        spark, table_path(data_dir, LOG_FILES), create_scratch_dir(spark, "validated")
    )


def merge_logs_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the CSV logs into the archive and return the result with each row's merge action."""
    archive_path = table_path(data_dir, ARCHIVE)
    log_path = table_path(data_dir, LOG_FILES)
    return merge_logs(
        spark, archive_path, log_path, create_scratch_dir(spark, "archive")
    )


def upload_logs_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload the latest log for each file name and list the objects in the object store."""
    return upload_logs(
        spark, table_path(data_dir, LOG_FILES), create_scratch_dir(spark, "store")
    )


def replay_logs_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all CSV files to a topic and return the published JSON events, numbered in file-name order."""
    return replay_logs(
        spark,
        table_path(data_dir, LOG_FILES),
        f"{create_scratch_dir(spark, 'replay')}/topic",
    )


def replayed_logs_to_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all CSV files to a topic and aggregate its events into 10-second windows."""
    scratch_dir = create_scratch_dir(spark, "chain")
    return logs_to_windows(
        spark,
        table_path(data_dir, LOG_FILES),
        f"{scratch_dir}/topic",
        f"{scratch_dir}/windows",
    )
