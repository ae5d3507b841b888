"""Paths and readers for the standard tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from rotorwake.functions.file_names import is_window_file
from rotorwake.schemas import MetricLabel
from rotorwake.sources.files import read_pages
from rotorwake.sources.tables import read_archive, read_labels
from rotorwake.sources.topics import open_topic

ARCHIVE = "flight_samples"
LOG_FILES = "log_files"
POLLS = "sensor_polls"
STOPS = "run_stops"
MESSAGES = "topic_messages"
WINDOW_FILES = "window_files"
LABELS = "metric_labels"
TABLES = (ARCHIVE, LOG_FILES, POLLS, STOPS, MESSAGES, WINDOW_FILES, LABELS)


def table_path(data_dir: str, table: str) -> str:
    """Return the Parquet path for one of the `TABLES`."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed log rows of all flights."""
    return read_archive(spark, table_path(data_dir, ARCHIVE))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all messages from the topic."""
    return open_topic(spark, table_path(data_dir, MESSAGES)).read()


def window_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the data files in the window folders as pages."""
    return read_pages(spark, table_path(data_dir, WINDOW_FILES), is_window_file())


def labels(spark: SparkSession, data_dir: str) -> list[MetricLabel]:
    """Read the labels of the metrics to chart."""
    return read_labels(spark, table_path(data_dir, LABELS))
