"""Windowed averages over the live topic: continuous upserts, append-only final windows and incremental catch-up."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwake.functions.times import utc_day
from rotorwake.operators.events import (
    TIMELINESS_TOLERANCE_S,
    decode_events,
    drone_events,
    is_timely,
)
from rotorwake.operators.windows import (
    MERGEABLE_WINDOW_SCHEMA,
    merge_totals,
    averages_from_totals,
    window_averages,
    window_totals,
)
from rotorwake.schemas import COUNTED_WINDOW_SCHEMA, WINDOW_COLUMNS
from rotorwake.sinks.incremental import KeyedTable
from rotorwake.sources.tables import read_table_if_present
from rotorwake.sources.topics import DEFAULT_TOPIC, open_topic
from rotorwake.streaming.running import (
    Queries,
    cached,
    start_parquet_sink,
    start_foreach_batch,
)


def get_current_windows_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of the streaming window job."""
    return KeyedTable(spark, path, COUNTED_WINDOW_SCHEMA, ("start_time",))


def start_window_averages(
    spark: SparkSession,
    source: str,
    output_path: str,
    checkpoint_path: str,
    topic: str = DEFAULT_TOPIC,
    every: str | None = None,
    batch_limit: int | None = None,
) -> Queries:
    """Upsert 10-second averages across the whole topic, including arbitrarily late events.

    There is no watermark, so windows are never evicted. State is one small row per window, at most
    8,640 per day regardless of the number of drones.
    """
    events = decode_events(open_topic(spark, source, topic).read_stream(batch_limit))
    table = get_current_windows_table(spark, output_path)
    return [
        start_foreach_batch(
            window_averages(events), table.upsert, checkpoint_path, every, "update"
        )
    ]


def read_window_averages(spark: SparkSession, output_path: str) -> DataFrame:
    """Return the current values of all windows written by `start_window_averages`."""
    return get_current_windows_table(spark, output_path).read()


def start_closed_windows(
    spark: SparkSession,
    source: str,
    output_path: str,
    checkpoint_path: str,
    topic: str = DEFAULT_TOPIC,
    every: str | None = None,
    tolerance_s: int = TIMELINESS_TOLERANCE_S,
) -> Queries:
    """Append finalised windows to `windows`, and events outside the timeliness tolerance to `untimely`.

    Timely events read in arrival order are at most twice the tolerance out of order in event time, so a
    watermark with that delay drops none of them. Events from a sender with excessive clock skew are
    untimely and do not advance the watermark.
    """
    events = decode_events(open_topic(spark, source, topic).read_stream())
    timely = is_timely(tolerance_s)
    closed_windows = window_averages(
        events.filter(timely).withWatermark("event_time", f"{2 * tolerance_s} seconds")
    )
    return [
        start_parquet_sink(
            closed_windows,
            f"{output_path}/windows",
            f"{checkpoint_path}/windows",
            every,
        ),
        start_parquet_sink(
            events.filter(~timely),
            f"{output_path}/untimely",
            f"{checkpoint_path}/untimely",
            every,
        ),
    ]


def read_closed_windows(spark: SparkSession, output_path: str) -> DataFrame:
    """Return the windows finalised so far by `start_closed_windows`."""
    return read_table_if_present(spark, f"{output_path}/windows", COUNTED_WINDOW_SCHEMA)


def _get_drone_windows_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = f"utc_day DATE, msg_key STRING, {MERGEABLE_WINDOW_SCHEMA}"
    return KeyedTable(
        spark, path, schema, ("utc_day", "start_time", "msg_key"), part="utc_day"
    )


def start_catch_up(
    spark: SparkSession,
    source: str,
    output_path: str,
    checkpoint_path: str,
    topic: str = DEFAULT_TOPIC,
) -> Queries:
    """Merge the messages received since the last run into the per-drone windows, then stop.

    The number of windows grows with the fleet, so this query keeps no streaming state. Each batch's totals
    are merged into the matching stored windows, and only the days present in the batch are read back.
    """
    table = _get_drone_windows_table(spark, output_path)
    group_cols = ["utc_day", "msg_key"]

    def merge_batch(events: DataFrame, batch_id: int) -> None:
        with cached(
            window_totals(
                events.withColumn("utc_day", utc_day("event_time")), group_cols
            )
        ) as batch_totals:
            # Safe to collect: valid event times span at most 46,297 days, and a batch covers only a few.
            (days,) = batch_totals.agg(F.collect_set("utc_day")).first()
            merged = merge_totals(
                table.read(before=batch_id).filter(F.col("utc_day").isin(days)),
                batch_totals,
                group_cols,
            )
            table.upsert(merged.select("*", *averages_from_totals()), batch_id)

    event_stream = drone_events(open_topic(spark, source, topic).read_stream())
    return [start_foreach_batch(event_stream, merge_batch, checkpoint_path, None)]


def read_drone_windows(spark: SparkSession, output_path: str) -> DataFrame:
    """Return the per-drone windows as of the last `start_catch_up` run."""
    return (
        _get_drone_windows_table(spark, output_path)
        .read()
        .select("msg_key", *WINDOW_COLUMNS, "event_count")
    )
