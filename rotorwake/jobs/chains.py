"""End-to-end pipelines from telemetry to a summary, window aggregates or charts."""

from pyspark.sql import DataFrame, SparkSession

from rotorwake.jobs.charts import chart_series
from rotorwake.jobs.logs import summarise_logs, upload_logs
from rotorwake.jobs.publishing import publish_polls, replay_logs
from rotorwake.jobs.recording import record_logs
from rotorwake.jobs.topic import aggregate_topic
from rotorwake.sources.topics import DEFAULT_TOPIC, new_delivery_id
from rotorwake.storage import ensure_directory


def polls_to_summary(
    spark: SparkSession, polls_path: str, log_folder: str, store_path: str | None = None
) -> DataFrame:
    """Record sensor polls as CSV logs, upload them if `store_path` is set, and summarise the log folder."""
    ensure_directory(spark, log_folder)
    record_logs(spark, polls_path, log_folder)
    if store_path:
        upload_logs(spark, log_folder, store_path, keep_folders=1)
    return summarise_logs(spark, log_folder)


def polls_to_series(
    spark: SparkSession,
    polls_path: str,
    target: str,
    window_folder: str,
    topic: str = DEFAULT_TOPIC,
    labels_path: str | None = None,
) -> DataFrame:
    """Publish sensor polls, aggregate only those events into a CSV folder, and build chart series from it."""
    delivery_id = new_delivery_id()
    publish_polls(spark, polls_path, target, topic, delivery=delivery_id)
    aggregate_topic(spark, target, window_folder, topic, delivery=delivery_id)
    return chart_series(spark, [window_folder], labels_path).drop("folder")


def logs_to_windows(
    spark: SparkSession,
    log_path: str,
    target: str,
    window_folder: str,
    topic: str = DEFAULT_TOPIC,
) -> DataFrame:
    """Replay CSV logs and aggregate only those events into a CSV folder. Runs end to end without a drone."""
    delivery_id = new_delivery_id()
    replay_logs(spark, log_path, target, topic, delivery_id)
    return aggregate_topic(
        spark, target, window_folder, topic, with_counts=True, delivery=delivery_id
    )
