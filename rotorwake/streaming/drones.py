"""Streaming drone tables: deduplicated events, latest status, and flight sessions split on inactivity gaps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwake.functions.readings import positive_or_null, valid_distance_or_null
from rotorwake.functions.times import MICROS_PER_SECOND, SECONDS_PER_DAY, period_index
from rotorwake.operators.events import (
    ARRIVAL_ORDER,
    decode_events,
    drone_events,
    is_timely,
)
from rotorwake.schemas import MEASURE_SCHEMA, MEASURES
from rotorwake.sinks.incremental import AppendTable, KeyedTable
from rotorwake.sources.topics import DEFAULT_TOPIC, open_topic
from rotorwake.streaming.running import (
    Queries,
    cached,
    start_parquet_sink,
    start_foreach_batch,
)

RETRY_TOLERANCE_S = (
    600  # maximum allowed difference between a message's record time and event time
)
SESSION_GAP_S = 30  # a longer inactivity gap ends a flight session

_EVENT_SCHEMA = f"msg_key STRING, event_time TIMESTAMP, {MEASURE_SCHEMA}"
_STATUS_SCHEMA = f"{_EVENT_SCHEMA}, battery_time TIMESTAMP, event_count BIGINT"
_SESSION_SCHEMA = """
    msg_key STRING, first_time TIMESTAMP, last_time TIMESTAMP, event_count BIGINT,
    max_height DOUBLE, min_battery DOUBLE
"""


def _get_unique_events_table(spark: SparkSession, output_path: str) -> AppendTable:
    return AppendTable(spark, f"{output_path}/events", _EVENT_SCHEMA)


def start_deduplication(
    spark: SparkSession,
    source: str,
    output_path: str,
    checkpoint_path: str,
    topic: str = DEFAULT_TOPIC,
    every: str | None = None,
    tolerance_s: int = RETRY_TOLERANCE_S,
) -> Queries:
    """Append deduplicated drone events to `events`. Route null-key and out-of-tolerance events to `set_aside`.

    `dropDuplicates` would shuffle every duplicate in a batch and keep an arbitrary one. An aggregation
    keeps the first arrival, and its watermark evicts state once no retry can arrive within the tolerance.
    """
    events = decode_events(open_topic(spark, source, topic).read_stream())
    is_valid = F.isnotnull("msg_key") & is_timely(tolerance_s)
    # In a streaming query, `current_timestamp` is fixed per micro-batch, even when the batch is replayed.
    deduplicated_events = (
        events.filter(is_valid)
        .withColumn("batch_time", F.current_timestamp())
        .withWatermark("event_time", f"{2 * tolerance_s + 1} seconds")
        .groupBy("msg_key", "event_time")
        .agg(
            F.min_by(F.struct(*MEASURES), F.struct(*ARRIVAL_ORDER)).alias("first"),
            F.expr("min(batch_time) = max(batch_time) AS is_new"),
        )
        .filter("is_new")
        .select("msg_key", "event_time", "first.*")
    )
    table = _get_unique_events_table(spark, output_path)
    return [
        start_foreach_batch(
            deduplicated_events,
            table.append,
            f"{checkpoint_path}/events",
            every,
            "update",
        ),
        start_parquet_sink(
            events.filter(~is_valid),
            f"{output_path}/set_aside",
            f"{checkpoint_path}/set_aside",
            every,
        ),
    ]


def read_unique_events(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the deduplicated events written so far by `start_deduplication`."""
    return _get_unique_events_table(spark, output_path).read()


def _get_status_table(spark: SparkSession, output_path: str) -> KeyedTable:
    return KeyedTable(spark, output_path, _STATUS_SCHEMA, ("msg_key",))


def get_latest_status(events: DataFrame) -> DataFrame:
    """Return each drone's latest event, latest non-null battery level and event count."""
    ordering_key = F.struct("event_time", *ARRIVAL_ORDER)
    battery_reading = F.struct("battery", F.col("event_time").alias("battery_time"))
    return (
        events.groupBy("msg_key")
        .agg(
            F.max_by(
                F.struct("event_time", "height", "pitch", "roll", "yaw"), ordering_key
            ).alias("newest"),
            F.max_by(
                battery_reading, F.when(F.isnotnull("battery"), ordering_key)
            ).alias("charge"),
            F.count("*").alias("event_count"),
        )
        .select("msg_key", "newest.*", "charge.*", "event_count")
    )


def start_latest_status(
    spark: SparkSession,
    source: str,
    output_path: str,
    checkpoint_path: str,
    topic: str = DEFAULT_TOPIC,
    every: str | None = None,
) -> Queries:
    """Upsert each drone's latest reading into a status table. A late event never overwrites a newer one."""
    status = get_latest_status(
        drone_events(open_topic(spark, source, topic).read_stream())
    )
    return [
        start_foreach_batch(
            status,
            _get_status_table(spark, output_path).upsert,
            checkpoint_path,
            every,
            "update",
        )
    ]


def read_latest_status(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the table maintained by `start_latest_status`, which has one row per drone."""
    return _get_status_table(spark, output_path).read()


def _get_sessions_table(spark: SparkSession, output_path: str) -> KeyedTable:
    start_day = f"unix_seconds(first_time) DIV {SECONDS_PER_DAY}"
    return KeyedTable(
        spark, output_path, _SESSION_SCHEMA, ("first_time", "msg_key"), part=start_day
    )


def _merge_spans(spans: DataFrame, group_key: Column) -> DataFrame:
    """Aggregate time spans into one span per drone and `group_key`."""
    return (
        spans.groupBy("msg_key", group_key.alias("group"))
        .agg(
            F.expr("min(first_time) AS first_time"),
            F.expr("max(last_time) AS last_time"),
            F.expr("sum(event_count) AS event_count"),
            F.expr("max(max_height) AS max_height"),
            F.expr("min(min_battery) AS min_battery"),
        )
        .drop("group")
    )


def _build_partial_sessions(events: DataFrame, pause_s: int) -> DataFrame:
    """Pre-aggregate events into one span per drone and `pause_s`-second bucket, which cannot contain a session gap."""
    spans = events.select(
        "msg_key",
        F.col("event_time").alias("first_time"),
        F.col("event_time").alias("last_time"),
        F.lit(1).alias("event_count"),
        valid_distance_or_null("height").alias("max_height"),
        positive_or_null("battery").alias("min_battery"),
    )
    return _merge_spans(spans, period_index("first_time", pause_s))


def _find_candidate_sessions(
    sessions: DataFrame, partial_sessions: DataFrame, pause_s: int
) -> DataFrame:
    """Return stored sessions that could merge with `partial_sessions`: same drone, on or near the same days."""
    micros_per_day = SECONDS_PER_DAY * MICROS_PER_SECOND
    gap_micros = pause_s * MICROS_PER_SECOND
    day_range = f"sequence((unix_micros(first_time) - {gap_micros}) DIV {micros_per_day}, (unix_micros(last_time) + {gap_micros}) DIV {micros_per_day})"
    exploded_days = F.expr(f"explode({day_range}) AS day")
    # This filter is pushed down to the file scan, so a batch of recent events does not read the full history.
    (cutoff_micros,) = partial_sessions.agg(
        F.min(F.unix_micros("first_time")) - gap_micros
    ).first()
    recent_sessions = sessions.filter(
        F.col("last_time") >= F.timestamp_micros(F.lit(cutoff_micros).cast("long"))
    )
    active_days = partial_sessions.select("msg_key", exploded_days).distinct()
    return (
        recent_sessions.select("*", exploded_days)
        .join(active_days, ["msg_key", "day"], "left_semi")
        .drop("day")
        .distinct()
    )


def start_sessions(
    spark: SparkSession,
    source: str,
    output_path: str,
    checkpoint_path: str,
    topic: str = DEFAULT_TOPIC,
    every: str | None = None,
    pause_s: int = SESSION_GAP_S,
) -> Queries:
    """Maintain a table of each drone's sessions, split on inactivity gaps longer than `pause_s` seconds.

    An arbitrarily late event can merge two sessions, so no watermark can finalise one. Each batch is
    merged with the stored sessions instead. The merge uses only pre-aggregated spans, at most 2,880
    per drone per day with the default gap.
    """
    table = _get_sessions_table(spark, output_path)
    # Each span's session window covers its own duration plus the gap. Decimals preserve microsecond precision.
    duration_s = "decimal(unix_seconds(last_time) - unix_seconds(first_time))"
    fraction_s = "(unix_micros(last_time) % 1000000 - unix_micros(first_time) % 1000000) * 0.000001"
    session_window = F.session_window(
        "first_time",
        F.make_interval(secs=F.expr(f"{duration_s} + {fraction_s} + {pause_s}")),
    )

    def merge_batch(events: DataFrame, batch_id: int) -> None:
        with cached(_build_partial_sessions(events, pause_s)) as partial_sessions:
            candidates = _find_candidate_sessions(
                table.read(before=batch_id), partial_sessions, pause_s
            )
            table.upsert(
                _merge_spans(partial_sessions.unionByName(candidates), session_window),
                batch_id,
                removed=candidates,
            )

    events = drone_events(open_topic(spark, source, topic).read_stream())
    return [start_foreach_batch(events, merge_batch, checkpoint_path, every)]


def read_sessions(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the current sessions written by `start_sessions`, excluding versions that were later extended or merged."""
    return _get_sessions_table(spark, output_path).read()
