"""Batch queries over the whole message topic."""

from pyspark.sql import DataFrame, SparkSession

from rotorwake.jobs.topic import (
    aggregate_topic,
    backfill_windows,
    capture_topic,
    decode_topic,
    quarantine_topic,
)
from rotorwake.operators import topic_audits, windows
from rotorwake.operators.events import decode_events, drone_events
from rotorwake.plans.data_folder import MESSAGES, archive, messages, table_path
from rotorwake.storage import create_scratch_dir


def topic_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the five measures per 10-second event-time window and return the rows written to CSV."""
    return aggregate_topic(
        spark, table_path(data_dir, MESSAGES), create_scratch_dir(spark, "windows")
    )


def decode_topic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic's events into a typed table with exact event times."""
    return decode_topic(
        spark, table_path(data_dir, MESSAGES), create_scratch_dir(spark, "events")
    )


def save_topic_as_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save events for replay as CSV captures per sender and day, and return the captured records."""
    return capture_topic(
        spark, table_path(data_dir, MESSAGES), create_scratch_dir(spark, "captures")
    )


def topic_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that are not valid events, each with its rejection reason."""
    return quarantine_topic(
        spark, table_path(data_dir, MESSAGES), create_scratch_dir(spark, "rejects")
    ).drop("msg_value")


def backfill_late_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published windows that change when late and replayed events are backfilled."""
    return backfill_windows(
        spark, table_path(data_dir, MESSAGES), create_scratch_dir(spark, "windows")
    )


def drone_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 10-second averages per drone. Events without a message key form one group."""
    return windows.window_averages(
        decode_events(messages(spark, data_dir)), by=["msg_key"]
    )


def window_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up window averages by minute, hour and day for zoomable charts."""
    return windows.window_rollups(decode_events(messages(spark, data_dir)))


def window_averages_legacy_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute windows that match legacy outputs, mapping the hour repeated when DST ends to its first occurrence."""
    return windows.legacy_window_averages(decode_events(messages(spark, data_dir)))


def circular_yaw_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the circular and arithmetic means of yaw per drone and window."""
    return windows.circular_yaw_windows(drone_events(messages(spark, data_dir)))


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, events, bytes and missing offsets per partition."""
    return topic_audits.audit_partitions(messages(spark, data_dir))


def event_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that would be dropped at each allowed-lateness threshold."""
    return topic_audits.profile_lateness(decode_events(messages(spark, data_dir)))


def replay_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archived flight was delivered to the topic fully, partially or not at all."""
    return topic_audits.audit_replay_delivery(
        archive(spark, data_dir), messages(spark, data_dir)
    )


def approx_hourly_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate hourly percentiles for each measure."""
    return topic_audits.compute_hourly_percentiles(
        decode_events(messages(spark, data_dir))
    )


def approx_active_drones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct drone count for each day and its trailing week."""
    return topic_audits.estimate_active_drones(drone_events(messages(spark, data_dir)))
