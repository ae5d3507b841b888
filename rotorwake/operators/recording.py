"""Convert raw sensor polls to flight log rows and live events, applying each run's stop conditions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotorwake.functions.file_names import flight_id_from_timestamp
from rotorwake.functions.readings import (
    finite,
    coalesce_finite,
    planar_speed,
    fast_round,
)
from rotorwake.functions.times import (
    to_epoch_seconds,
    has_elapsed,
    format_iso_timestamp,
)
from rotorwake.operators.events import event_payload
from rotorwake.operators.landing import (
    DEFAULT_LANDING_CONFIG,
    LandingConfig,
    take_until_sustained,
)
from rotorwake.operators.skew import join_lookup
from rotorwake.operators.timeline import (
    RunningAggregate,
    Timeline,
    running_first,
    row_no,
)
from rotorwake.schemas import LOG_COLUMNS, MEASURES, STRING_COLUMNS

# Maps each log column to its source column in the polls.
LOG_COLUMN_TO_READING = {
    "state": "flight_state",
    "battery_percent": "battery",
    "height_cm": "height",
    "bottom_range_cm": "bottom_range",
    "front_range_cm": "front_range",
    "angle_roll_deg": "angle_x",
    "angle_pitch_deg": "angle_y",
    "angle_yaw_deg": "angle_z",
    "rel_x": "pos_x",
    "rel_y": "pos_y",
    "rel_z": "pos_z",
    "accel_x": "accel_x",
    "accel_y": "accel_y",
    "accel_z": "accel_z",
    "color_front": "front_color",
    "color_back": "back_color",
    "temp_c": "temperature",
}

# Maps each event measure to its source column in the polls.
MEASURE_TO_READING = {
    "height": "height",
    "pitch": "angle_y",
    "roll": "angle_x",
    "yaw": "angle_z",
    "battery": "battery",
}

LOGGED_DECIMALS = 3  # Decimal places for elapsed time, flow and speed
TIME_LIMIT_S = 120.0  # Default maximum recording duration

# A live run publishes until both thresholds are reached.
LIVE_DURATION_S = 60.0
LIVE_MIN_MESSAGES = 120

POLL_ORDER = ("monotonic_s", "poll_id")

_BLOCK_S = 600


def build_poll_timeline(polls: DataFrame) -> Timeline:
    """Build a timeline of polls keyed by run, splitting long runs into ten-minute blocks of monotonic time."""
    return Timeline.of(
        polls, "run_id", POLL_ORDER, F.floor(F.col("monotonic_s") / _BLOCK_S)
    )


def _optical_flow(axis: str) -> Column:
    """Return the optical flow along `axis`, falling back to the legacy column and then to 0."""
    return coalesce_finite(f"flow_velocity_{axis}", f"flow_{axis}", default=0.0)


def _speed() -> Column:
    return planar_speed(_optical_flow("x"), _optical_flow("y"))


def poll_is_landed(rule: LandingConfig) -> Column:
    """Check whether a poll's height and unrounded speed are within the landing thresholds."""
    return rule.is_landed(finite("height"), _speed())


def clock_struct() -> Column:
    """Return a poll's clock columns as a struct. A run's `first` one determines its flight id and start time."""
    return F.struct("monotonic_s", "polled_at", "utc_offset_min")


def _run_progress_aggregates() -> dict[str, RunningAggregate]:
    return {"first": running_first(clock_struct()), "row_no": row_no()}


def run_reached_duration(duration_s: float) -> Column:
    """Check whether at least `duration_s` has elapsed since the run's `first` poll."""
    return has_elapsed(F.col("first.monotonic_s"), F.col("monotonic_s"), duration_s)


def run_flight_id() -> Column:
    """Derive a run's flight id from the local time of its `first` poll."""
    return flight_id_from_timestamp("first.polled_at", "first.utc_offset_min")


def number_polls(polls: DataFrame) -> DataFrame:
    """Add each poll's `row_no` within its run, and the clock struct of the run's `first` poll."""
    return build_poll_timeline(polls).scan(**_run_progress_aggregates())


def to_log_rows(numbered_polls: DataFrame, *extra_columns: str) -> DataFrame:
    """Project numbered polls to `poll_id`, `run_id`, `row_no`, `flight_id`, the 22 log columns and `extra_columns`."""
    derived_columns = {
        "elapsed_s": F.col("monotonic_s") - F.col("first.monotonic_s"),
        "flow_vx_cms": _optical_flow("x"),
        "flow_vy_cms": _optical_flow("y"),
        "speed_cms": _speed(),
    }
    column_exprs = {
        name: fast_round(value, LOGGED_DECIMALS)
        for name, value in derived_columns.items()
    }
    column_exprs["ts_iso"] = format_iso_timestamp("polled_at", "utc_offset_min")
    for name, source_col in LOG_COLUMN_TO_READING.items():
        column_exprs[name] = (
            F.col(source_col) if name in STRING_COLUMNS else finite(source_col)
        )
    return numbered_polls.select(
        "poll_id",
        "run_id",
        "row_no",
        run_flight_id().alias("flight_id"),
        *(column_exprs[name].alias(name) for name in LOG_COLUMNS),
        *extra_columns,
    )


def truncate_polls_at_stop(
    polls: DataFrame,
    time_limit_s: float | None = TIME_LIMIT_S,
    rule: LandingConfig | None = DEFAULT_LANDING_CONFIG,
) -> DataFrame:
    """Return each run's numbered polls up to its time limit or landing. Pass None to disable either condition.

    The time limit excludes the poll that reaches it and flags the run with `overruns`.
    Landing includes the poll that triggers it, flagged with `is_trigger`. Polls past the time limit
    are filtered out before sorting.
    """
    if time_limit_s is None:
        polls = polls.withColumn("overruns", F.lit(False))
    else:
        run_reaches_limit = has_elapsed(
            F.min("monotonic_s"), F.max("monotonic_s"), time_limit_s
        )
        run_stats = polls.groupBy("run_id").agg(
            F.min("monotonic_s").alias("start_s"), run_reaches_limit.alias("overruns")
        )
        poll_reaches_limit = has_elapsed(
            F.col("start_s"), F.col("monotonic_s"), time_limit_s
        )
        polls = join_lookup(polls, run_stats, ["run_id"]).filter(~poll_reaches_limit)
    if rule is None:
        return number_polls(polls.withColumn("is_trigger", F.lit(False)))
    timeline = build_poll_timeline(polls.withColumn("landed", poll_is_landed(rule)))
    return take_until_sustained(timeline, "landed", "monotonic_s", rule.hold_s).scan(
        **_run_progress_aggregates()
    )


def build_stop_report(truncated_polls: DataFrame) -> DataFrame:
    """Report the stop reason, row count and last poll written for each run from `truncate_polls_at_stop`."""
    reason = F.when(F.bool_or("is_trigger"), "landed").when(
        F.bool_or("overruns"), "time_limit"
    )
    return truncated_polls.groupBy("run_id").agg(
        reason.otherwise("end_of_input").alias("stop_reason"),
        F.count("*").alias("rows_written"),
        F.max_by("poll_id", "row_no").alias("last_poll_id"),
    )


def to_messages_until_limits(
    numbered_polls: DataFrame, duration_s: float | None, min_messages: int
) -> DataFrame:
    """Convert numbered polls to events until their run reaches both `duration_s` and `min_messages`.

    Both conditions stay true once met, so a filter is equivalent to a sequential loop. If
    `duration_s` is None, all polls are converted.
    """
    if duration_s is not None:
        numbered_polls = numbered_polls.filter(
            ~run_reached_duration(duration_s) | (F.col("row_no") <= min_messages)
        )
    events = numbered_polls.select(
        "poll_id",
        "run_id",
        F.col("row_no").alias("send_no"),
        to_epoch_seconds("polled_at").alias("epoch_s"),
        *(finite(MEASURE_TO_READING[name]).alias(name) for name in MEASURES),
    )
    return events.withColumn("payload", event_payload())


def build_live_messages(
    polls: DataFrame,
    duration_s: float | None = LIVE_DURATION_S,
    min_messages: int = LIVE_MIN_MESSAGES,
) -> DataFrame:
    """Apply `to_messages_until_limits` to complete runs, shuffling and sorting only the polls to be sent."""
    if duration_s is not None:
        sort_key = F.struct(*POLL_ORDER)
        # Spark also applies this window limit before the shuffle, so each task emits only a few polls per run.
        ranked_polls = polls.withColumn(
            "row_no",
            F.row_number().over(Window.partitionBy("run_id").orderBy(*POLL_ORDER)),
        )
        run_bounds = ranked_polls.filter(
            F.col("row_no") <= max(min_messages, 1)
        ).groupBy("run_id")
        run_bounds = run_bounds.agg(
            F.min("monotonic_s").alias("start_s"), F.max(sort_key).alias("last_due")
        )
        should_send = ~has_elapsed(
            F.col("start_s"), F.col("monotonic_s"), duration_s
        ) | (sort_key <= F.col("last_due"))
        polls = join_lookup(polls, run_bounds, ["run_id"]).filter(should_send)
    return to_messages_until_limits(number_polls(polls), duration_s, min_messages)
