"""Convert stored CSV logs and captures into a numbered sequence of events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorwake.functions import file_names
from rotorwake.functions.evaluation import eval_once
from rotorwake.functions.times import to_epoch_seconds, parse_timestamp
from rotorwake.operators.csv_records import ColumnBindings, to_records
from rotorwake.operators.events import event_payload
from rotorwake.operators.numbering import add_row_numbers
from rotorwake.schemas import MEASURE_SCHEMA, MEASURES
from rotorwake.session import get_shuffle_partitions

# Maps each event measure to its source column in the log.
MEASURE_TO_LOG_COLUMN = {
    "height": "height_cm",
    "pitch": "angle_pitch_deg",
    "roll": "angle_roll_deg",
    "yaw": "angle_yaw_deg",
    "battery": "battery_percent",
}

MESSAGE_LEDGER_SCHEMA = f"""
    file_path STRING, record_no BIGINT, send_no BIGINT, epoch_s DOUBLE, {MEASURE_SCHEMA}, payload STRING
"""

# Capture headers use the event field names; log headers use the longer column names.
_TIME_BINDING = {"time_text": ("timestamp", "ts_iso")}
_MEASURE_BINDINGS = {
    measure: (measure, column) for measure, column in MEASURE_TO_LOG_COLUMN.items()
}


def _parse_timestamped_records(
    pages: DataFrame, measure_bindings: ColumnBindings
) -> DataFrame:
    """Parse every record with the given measures and an `event_time`, which is null if unparseable."""
    return to_records(pages, _TIME_BINDING, measure_bindings).withColumn(
        "event_time", eval_once(parse_timestamp("time_text"))
    )


def number_files(files: DataFrame) -> DataFrame:
    """Add a 1-based `file_no`, ordered by file name and then path."""
    return add_row_numbers(
        files.orderBy(file_names.file_name(), "file_path"), "file_no"
    )


def replay_messages(pages: DataFrame, *kept: str) -> DataFrame:
    """Build one message per record with a valid timestamp, with `send_no` ordered by file name, path and record.

    Pages are sorted while they are still compact text. Their records are then already in send order
    and are parsed once, so the messages themselves are never shuffled. `kept` lists extra columns
    to return: page columns or `event_time`.
    """
    sort_keys = (file_names.file_name(), "file_path", "records_before")
    sorted_pages = pages.repartitionByRange(
        get_shuffle_partitions(pages.sparkSession), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    events = (
        _parse_timestamped_records(sorted_pages, _MEASURE_BINDINGS)
        .filter("event_time IS NOT NULL")
        .select(
            "file_path",
            "record_no",
            to_epoch_seconds("event_time").alias("epoch_s"),
            *MEASURES,
            *kept,
        )
    )
    return add_row_numbers(events, "send_no").select(
        "file_path",
        "record_no",
        "send_no",
        "epoch_s",
        *MEASURES,
        event_payload().alias("payload"),
        *kept,
    )


def count_replay_records(pages: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the sent and skipped record counts and the sent time range for each numbered file.

    `messages` is the output of `replay_messages` for `pages`, with `file_no` and `event_time`, to avoid reparsing.
    """
    # Union in one row per page so that files without records are included.
    return (
        messages.select("file_path", "file_no", "event_time")
        .unionByName(
            pages.selectExpr("file_path", "file_no", "size(lines) AS record_count"),
            allowMissingColumns=True,
        )
        .groupBy("file_path", "file_no")
        .agg(
            F.expr("count(event_time) AS sent_count"),
            F.expr("sum(record_count) - count(event_time) AS skipped_count"),
            F.expr("min(event_time) AS first_time"),
            F.expr("max(event_time) AS last_time"),
        )
    )
