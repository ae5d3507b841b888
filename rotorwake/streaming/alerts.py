"""Landing and low-battery alerts, both of which depend on the order of a drone's readings.

A stateful Python function would send all rows for a hot key to a single task. State is stored in a
table instead, holding the one or two rows per key that later batches need. These rows are prepended
to the next micro-batch, which then runs through the same block-wise operators as a batch job.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwake.functions.readings import positive_or_null
from rotorwake.functions.times import has_elapsed, period_index
from rotorwake.operators.events import ARRIVAL_ORDER, drone_events
from rotorwake.operators.landing import (
    DEFAULT_LANDING_CONFIG,
    LandingConfig,
    detect_sustained_condition,
)
from rotorwake.operators.recording import (
    POLL_ORDER,
    build_poll_timeline,
    poll_is_landed,
)
from rotorwake.operators.timeline import Timeline, running_sum, running_step_sum
from rotorwake.schemas import POLL_SCHEMA
from rotorwake.sinks.incremental import AppendTable, KeyedTable
from rotorwake.sources.tables import read_table_stream
from rotorwake.sources.topics import DEFAULT_TOPIC, open_topic
from rotorwake.streaming.running import Queries, cached, start_foreach_batch

# Battery percentages at which an alert is triggered and re-armed, respectively.
LOW_BATTERY_THRESHOLD = 20.0
RECHARGED_BATTERY_THRESHOLD = 50.0

_ARRIVAL_BLOCK_S = 60

_LANDING_ALERT_SCHEMA = "run_id BIGINT, alert_no BIGINT, poll_id BIGINT, polled_at TIMESTAMP, since_poll_id BIGINT"
_RUN_STATE_SCHEMA = """
    run_id BIGINT, alerts_before BIGINT, landed BOOLEAN, polls ARRAY<STRUCT<monotonic_s: DOUBLE, poll_id: BIGINT>>
"""
_BATTERY_ALERT_SCHEMA = """
    msg_key STRING, alert_no BIGINT, partition_id BIGINT, msg_offset BIGINT, event_time TIMESTAMP, battery DOUBLE
"""
_DRONE_STATE_SCHEMA = "msg_key STRING, alerts_before BIGINT, low BOOLEAN"


def _get_alerts_table(
    spark: SparkSession, output_path: str, schema: str
) -> AppendTable:
    return AppendTable(spark, f"{output_path}/alerts", schema)


def _filter_alerts_and_last_rows(
    timeline: Timeline, flagged_rows: DataFrame
) -> DataFrame:
    """Keep only the rows the outputs need: those flagged `is_alert` and the last row of each block."""
    is_last_in_block = F.lead(timeline.keys[0]).over(timeline.in_block).isNull()
    return flagged_rows.withColumn("ends_block", is_last_in_block).filter(
        "is_alert OR ends_block"
    )


def _write_alerts_and_state(
    flagged_rows: DataFrame,
    alerts: AppendTable,
    state: KeyedTable,
    last_row: Column,
    batch_id: int,
) -> None:
    """Append a batch's alerts, then upsert the fields of each key's `last_row` as state for the next batch."""
    with cached(flagged_rows):
        alerts.append(flagged_rows.filter("is_alert"), batch_id)
        new_state = flagged_rows.groupBy(*state.keys).agg(
            F.max("alert_no").alias("alerts_before"), last_row.alias("last")
        )
        state.upsert(new_state.select("*", "last.*"), batch_id)


def _detect_landings(
    polls: DataFrame, previous_state: DataFrame, hold_s: float
) -> DataFrame:
    """Return the polls that trigger an alert or end a block, with `is_alert`, `alert_no` and the start of their streak."""
    state_polls = previous_state.select(
        "*", F.posexplode("polls").alias("place", "poll")
    ).selectExpr(
        "run_id", "poll.*", "landed", "if(place = 0, alerts_before, 0) AS alerts_before"
    )
    timeline = build_poll_timeline(polls).preceded_by(state_polls)
    was_sustained = F.col("before.landed") & has_elapsed(
        F.col("since.monotonic_s"), F.col("before.monotonic_s"), hold_s
    )
    flagged_rows = detect_sustained_condition(
        timeline, "landed", "monotonic_s", hold_s
    ).withColumns(
        {
            "is_alert": F.col("sustained")
            & ~was_sustained.eqNullSafe(True)
            & F.isnull("alerts_before"),
            "since_poll_id": F.col("since.poll_id"),
        }
    )
    numbered_rows = timeline.with_rows(flagged_rows).scan(
        alert_no=running_sum(F.expr("coalesce(alerts_before, int(is_alert))"))
    )
    return _filter_alerts_and_last_rows(timeline, numbered_rows)


def start_landing_alerts(
    spark: SparkSession,
    polls_path: str,
    output_path: str,
    checkpoint_path: str,
    every: str | None = None,
    max_height_cm: float = DEFAULT_LANDING_CONFIG.max_height_cm,
    max_speed_cms: float = DEFAULT_LANDING_CONFIG.max_speed_cms,
    hold_s: float = DEFAULT_LANDING_CONFIG.hold_s,
) -> Queries:
    """Append an alert each time a run stays within the height and speed limits for `hold_s` seconds.

    Each run's polls must arrive in order across batches.
    """
    alerts = _get_alerts_table(spark, output_path, _LANDING_ALERT_SCHEMA)
    state = KeyedTable(spark, f"{output_path}/state", _RUN_STATE_SCHEMA, ("run_id",))
    # The first and latest polls are enough to represent the current streak in the state.
    streak_bounds = "array_distinct(array(struct(since.monotonic_s, since.poll_id), struct(monotonic_s, poll_id)))"

    def process_batch(polls: DataFrame, batch_id: int) -> None:
        last_row = F.max_by(
            F.expr(f"struct(landed, {streak_bounds} AS polls)"), F.struct(*POLL_ORDER)
        )
        _write_alerts_and_state(
            _detect_landings(polls, state.look_up(polls, before=batch_id), hold_s),
            alerts,
            state,
            last_row,
            batch_id,
        )

    is_landed = poll_is_landed(
        LandingConfig(max_height_cm, max_speed_cms, hold_s)
    ).alias("landed")
    polls = read_table_stream(spark, polls_path, POLL_SCHEMA).select(
        "run_id", *POLL_ORDER, "polled_at", is_landed
    )
    return [start_foreach_batch(polls, process_batch, checkpoint_path, every)]


def read_landing_alerts(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the alerts written so far by `start_landing_alerts`."""
    return _get_alerts_table(spark, output_path, _LANDING_ALERT_SCHEMA).read()


def _detect_low_battery(events: DataFrame, previous_state: DataFrame) -> DataFrame:
    """Return the events that trigger an alert or end a block, with `is_alert` and `alert_no`."""
    # State rows have nulls in the arrival order columns, so they sort first.
    timeline = Timeline.of(
        events, "msg_key", ARRIVAL_ORDER, period_index("record_time", _ARRIVAL_BLOCK_S)
    )
    timeline = timeline.preceded_by(previous_state)
    is_alert = F.expr(
        "point.low AND point.alerts_before IS NULL AND before.low IS NOT TRUE"
    )
    numbered_rows = timeline.scan(
        point=F.struct("low", "alerts_before"),
        alert_no=running_step_sum(
            F.coalesce("point.alerts_before", is_alert.cast("int"))
        ),
    )
    return _filter_alerts_and_last_rows(
        timeline, numbered_rows.withColumn("is_alert", is_alert)
    )


def start_battery_alerts(
    spark: SparkSession,
    source: str,
    output_path: str,
    checkpoint_path: str,
    topic: str = DEFAULT_TOPIC,
    every: str | None = None,
    low: float = LOW_BATTERY_THRESHOLD,
    recharged: float = RECHARGED_BATTERY_THRESHOLD,
) -> Queries:
    """Append an alert when a drone's battery is at or below `low`, re-arming only once it reaches `recharged`.

    Events are processed in arrival order. Levels between the thresholds do not affect state and are filtered out.
    """
    alerts = _get_alerts_table(spark, output_path, _BATTERY_ALERT_SCHEMA)
    state = KeyedTable(spark, f"{output_path}/state", _DRONE_STATE_SCHEMA, ("msg_key",))

    def process_batch(events: DataFrame, batch_id: int) -> None:
        last_row = F.max_by(F.struct("low"), F.struct(*ARRIVAL_ORDER))
        with cached(events):
            _write_alerts_and_state(
                _detect_low_battery(events, state.look_up(events, before=batch_id)),
                alerts,
                state,
                last_row,
                batch_id,
            )

    level = positive_or_null("battery")
    events = drone_events(open_topic(spark, source, topic).read_stream()).filter(
        (level <= low) | (level >= recharged)
    )
    threshold_events = events.select(
        "msg_key", *ARRIVAL_ORDER, "event_time", "battery", (level <= low).alias("low")
    )
    return [
        start_foreach_batch(threshold_events, process_batch, checkpoint_path, every)
    ]


def read_battery_alerts(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the alerts written so far by `start_battery_alerts`."""
    return _get_alerts_table(spark, output_path, _BATTERY_ALERT_SCHEMA).read()
