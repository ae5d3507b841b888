"""Serialise six-field JSON events for a topic, and parse and validate the messages read from one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwake.functions import json_text
from rotorwake.functions.evaluation import eval_once
from rotorwake.functions.readings import finite
from rotorwake.functions.times import MICROS_PER_SECOND, from_epoch_seconds
from rotorwake.schemas import EVENT_FIELDS, MEASURES

# Valid event times in epoch seconds; the upper bound catches producers that send milliseconds.
PLAUSIBLE_EPOCH_RANGE = (0.0, 4e9)
# Years 1 to 9999 plus a day's offset either way, covering every timestamp this library can publish.
FULL_EPOCH_RANGE = (-62_135_683_200.0, 253_402_387_200.0)

TIMELINESS_TOLERANCE_S = 60  # live windows include events whose record time is within this of their event time
ARRIVAL_ORDER = ("record_time", "partition_id", "msg_offset")


def event_payload() -> Column:
    """Serialise the columns `epoch_s`, `height`, `pitch`, `roll`, `yaw` and `battery` as a JSON event."""
    # As a decimal the time is written as 1730000000.250000; as a double it would be 1.73000000025E9.
    return json_text.to_json_object(
        [F.expr("CAST(epoch_s AS DECIMAL(18, 6)) AS timestamp"), *MEASURES]
    )


def _with_parsed_fields(messages: DataFrame) -> DataFrame:
    """Add a `fields` struct of six doubles, with NaN for non-numeric values. It is null for malformed JSON."""
    is_flat_numeric = F.expr(
        f"plain IS NOT NULL AND plain.{json_text.CORRUPT_RECORD_FIELD} IS NULL"
    )
    parsed_df = (
        messages.withColumn(
            "text", eval_once(F.expr("try_validate_utf8(string(msg_value))"))
        )
        .withColumn(
            "plain", eval_once(json_text.parse_flat_numbers("text", EVENT_FIELDS))
        )
        .withColumn(
            "unusual",
            eval_once(
                F.when(
                    ~is_flat_numeric, json_text.parse_json_object("text", EVENT_FIELDS)
                )
            ),
        )
    )
    fields = F.when(
        is_flat_numeric, F.struct(*(f"plain.{name}" for name in EVENT_FIELDS))
    ).when(
        F.isnotnull("unusual"),
        F.struct(
            *(
                json_text.parse_json_number(f"unusual.{name}").alias(name)
                for name in EVENT_FIELDS
            )
        ),
    )
    return parsed_df.select(*messages.columns, eval_once(fields).alias("fields"))


def validate_messages(
    messages: DataFrame, epoch_range: tuple[float, float] = PLAUSIBLE_EPOCH_RANGE
) -> DataFrame:
    """Return every message with either its `event_time` and five measures, or a rejection `reason`.

    A measure that is not a finite JSON number becomes null without affecting the others. Supports streaming input.
    """
    epoch_s = F.col("fields.timestamp")
    is_number = finite("fields.timestamp").isNotNull()
    in_range = (epoch_s >= epoch_range[0]) & (epoch_s < epoch_range[1])
    reason = (
        F.when(F.expr("coalesce(octet_length(msg_value), 0) = 0"), "empty")
        .when(F.isnull("fields"), "malformed")
        .when(epoch_s.isNull(), "no_timestamp")
        .when(~is_number, "bad_timestamp")
        .when(~in_range, "out_of_range")
    )
    return _with_parsed_fields(messages).select(
        *messages.columns,
        reason.alias("reason"),
        F.when(is_number & in_range, from_epoch_seconds("fields.timestamp")).alias(
            "event_time"
        ),
        *(finite(f"fields.{name}").alias(name) for name in MEASURES),
    )


def decode_events(
    messages: DataFrame, epoch_range: tuple[float, float] = PLAUSIBLE_EPOCH_RANGE
) -> DataFrame:
    """Decode valid messages into events with `event_time` and the five measures."""
    return (
        validate_messages(messages, epoch_range)
        .filter("event_time IS NOT NULL")
        .drop("reason")
    )


def drone_events(messages: DataFrame) -> DataFrame:
    """Return the valid events that have a drone id in `msg_key`."""
    return decode_events(messages.filter("msg_key IS NOT NULL"))


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return invalid messages with their rejection `reason` and original bytes."""
    return (
        validate_messages(messages)
        .filter("event_time IS NULL")
        .select(
            "partition_id",
            "msg_offset",
            "msg_key",
            "record_time",
            "reason",
            value_bytes(),
            "msg_value",
        )
    )


def value_bytes() -> Column:
    """Return the size of the message value in bytes, or 0 if it is null."""
    return F.expr("bigint(coalesce(octet_length(msg_value), 0))").alias("value_bytes")


def delay_micros() -> Column:
    """Return broker record time minus event time in microseconds; negative if the sender's clock is ahead."""
    return F.expr("unix_micros(record_time) - unix_micros(event_time)")


def is_timely(tolerance_s: int) -> Column:
    """Return whether event time and record time differ by at most `tolerance_s` in either direction."""
    return F.abs(delay_micros()) <= tolerance_s * MICROS_PER_SECOND
