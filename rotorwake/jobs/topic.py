"""Batch jobs that read an entire topic. `source` is `kafka://host:port` or the path of a topic table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwake.functions.times import utc_day
from rotorwake.jobs.reporting import log_value_counts
from rotorwake.operators import events, windows
from rotorwake.operators.captures import build_capture_records
from rotorwake.schemas import EVENT_FIELDS, MEASURES, WINDOW_COLUMNS, WINDOW_S
from rotorwake.sinks.incremental import KeyedTable
from rotorwake.sinks.named_files import write_csv_files
from rotorwake.sinks.tables import preview, write_table, write_window_csv
from rotorwake.sources.topics import DEFAULT_TOPIC, KAFKA_SCHEME, open_topic
from rotorwake.storage import materialise, validate_output_path

log = logging.getLogger(__name__)


def _read_messages(
    spark: SparkSession,
    source: str,
    topic: str,
    output_path: str,
    delivery: str | None = None,
) -> DataFrame:
    if not source.startswith(KAFKA_SCHEME):
        validate_output_path(spark, output_path, source)
    return open_topic(spark, source, topic).read(delivery)


def aggregate_topic(
    spark: SparkSession,
    source: str,
    output_path: str,
    topic: str = DEFAULT_TOPIC,
    window_s: int = WINDOW_S,
    single_file: bool = False,
    with_counts: bool = False,
    delivery: str | None = None,
) -> DataFrame:
    """Average the five measures per event-time window, write them to a CSV folder and print a preview.

    A rerun overwrites the folder; an empty topic leaves it unchanged. Events dated before 1970 or
    after 2096 are dropped as invalid. If `delivery` is set, only the events that this library
    published under that name are read, and their timestamps are trusted.
    """
    messages = _read_messages(spark, source, topic, output_path, delivery)
    decoded = events.decode_events(
        messages, events.FULL_EPOCH_RANGE if delivery else events.PLAUSIBLE_EPOCH_RANGE
    )
    averages = windows.window_averages(decoded, width_s=window_s)
    if not with_counts:
        averages = averages.drop("event_count")
    if open_topic(spark, source, topic).is_empty():
        log.warning(
            "topic %s at %s is empty; %s was left as it is", topic, source, output_path
        )
        return averages.limit(0)
    output_df = write_window_csv(averages, output_path, single_file)
    preview(output_df, 20, order_by=["start_time"])
    return output_df


def decode_topic(
    spark: SparkSession, source: str, output_path: str, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Write the topic's events as a typed table, partitioned by UTC day."""
    decoded = events.decode_events(
        _read_messages(spark, source, topic, output_path)
    ).select(
        "partition_id",
        "msg_offset",
        "msg_key",
        "event_time",
        utc_day("event_time").alias("utc_day"),
        *MEASURES,
    )
    # Rebalance so that a low-volume day gets one file and a high-volume day is split across tasks.
    return write_table(decoded.hint("rebalance", "utc_day"), output_path, ["utc_day"])


def capture_topic(
    spark: SparkSession, source: str, output_folder: str, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Save the topic's events as CSV captures for the replay job, one per sender and UTC day; return the records.

    A rerun overwrites the same files; an empty topic leaves the folder unchanged.
    """
    records = build_capture_records(
        events.decode_events(_read_messages(spark, source, topic, output_folder))
    )
    if open_topic(spark, source, topic).is_empty():
        log.warning(
            "topic %s at %s is empty; %s was left as it is",
            topic,
            source,
            output_folder,
        )
    else:
        csv_rows = records.withColumnsRenamed(
            {"time_text": "timestamp", "record_no": "row_no"}
        )
        write_csv_files(csv_rows, EVENT_FIELDS, output_folder)
    return records.drop("name")


def quarantine_topic(
    spark: SparkSession, source: str, output_path: str, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Write invalid messages to a dead-letter table, with the rejection reason and their original bytes."""
    dead_letters = events.dead_letters(
        _read_messages(spark, source, topic, output_path)
    )
    output_df = write_table(dead_letters.hint("rebalance"), output_path)
    log_value_counts(output_df, "reason", "dead letters")
    return output_df


def get_windows_table(spark: SparkSession, table_path: str) -> KeyedTable:
    """Return the target table of `backfill_windows`: averages, totals and the count of backfilled events."""
    return KeyedTable(
        spark,
        table_path,
        f"{windows.MERGEABLE_WINDOW_SCHEMA}, added_count BIGINT",
        ("start_time",),
    )


def backfill_windows(
    spark: SparkSession,
    source: str,
    table_path: str,
    topic: str = DEFAULT_TOPIC,
    tolerance_s: int = events.TIMELINESS_TOLERANCE_S,
) -> DataFrame:
    """Upsert window aggregates for on-time events, merge in the remaining events and return the changed windows.

    The merge always starts from the on-time aggregates, so a rerun never double-counts an event.
    """
    decoded = events.decode_events(_read_messages(spark, source, topic, table_path))
    totals = materialise(
        windows.window_totals(
            decoded.withColumn("timely", events.is_timely(tolerance_s)), ["timely"]
        )
    )
    table = get_windows_table(spark, table_path)
    average_cols = windows.averages_from_totals()
    table.upsert(
        totals.filter("timely").select("*", *average_cols, F.expr("0L AS added_count")),
        0,
    )

    merged = windows.merge_totals(
        table.read(before=1), totals.filter("NOT timely").drop("timely")
    )
    table.upsert(merged.select("*", *average_cols), 1)
    return table.changes(1).selectExpr(
        *WINDOW_COLUMNS,
        "if(event_count > added_count, 'updated', 'inserted') AS outcome",
        "event_count - added_count AS timely_count",
        "added_count",
    )
