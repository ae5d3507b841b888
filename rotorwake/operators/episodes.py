"""Segment flights into episodes: phases, battery discharges, obstacle approaches and touchdowns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotorwake.functions.readings import (
    finite,
    positive_or_null,
    valid_distance_or_null,
    euclidean_norm,
)
from rotorwake.operators.samples import build_sample_timeline
from rotorwake.operators.surroundings import (
    rolling_max,
    filter_near_marked,
    samples_with_margin,
)
from rotorwake.operators.timeline import running_last, previous_value, run_no
from rotorwake.schemas import ACCELERATION_COLUMNS, FLYING, LANDING, READY


def flight_phases(archive: DataFrame) -> DataFrame:
    """Group consecutive same-state samples into phases. Each ends where the next starts; null states are skipped."""
    samples = build_sample_timeline(
        archive.filter("state IS NOT NULL"),
        "state",
        height=valid_distance_or_null("height_cm"),
    )
    is_state_change = F.expr("before.state <> point.state")
    numbered_df = samples.scan(
        point=F.struct("state"), own_phase=run_no(is_state_change)
    )
    # Also assign a phase's first sample to the previous phase, to supply its end time and next state.
    phase_numbers = F.when(
        is_state_change, F.expr("array(own_phase, own_phase - 1)")
    ).otherwise(F.array("own_phase"))
    current_phase_filter = "FILTER (WHERE own_phase = phase_no)"
    next_phase_filter = "FILTER (WHERE own_phase > phase_no)"
    # Group by state first: aggregating strings in the large aggregation would rule out hash aggregation.
    return (
        numbered_df.withColumn("phase_no", F.explode(phase_numbers))
        .groupBy("flight_id", "phase_no", "own_phase", "state")
        .agg(
            F.min("elapsed_s").alias("start_s"),
            F.max("elapsed_s").alias("end_s"),
            F.count("*").alias("samples"),
            F.max("height").alias("height"),
        )
        .groupBy("flight_id", "phase_no")
        .agg(
            F.expr(f"max(state) {current_phase_filter} AS state"),
            F.expr(f"max(state) {next_phase_filter} AS next_state"),
            F.expr("min(start_s) AS start_s"),
            F.expr("max(end_s) AS end_s"),
            F.expr(f"sum(samples) {current_phase_filter} AS samples"),
            F.expr(f"max(height) {current_phase_filter} AS max_height_cm"),
        )
    )


def battery_discharges(
    archive: DataFrame, swap_threshold_pct: float = 10.0, max_gap_ms: int = 60_000
) -> DataFrame:
    """Sessionise airborne samples into battery discharges, with the least-squares drain in percent per minute.

    A rise of at least `swap_threshold_pct` percentage points or a gap over `max_gap_ms` starts a new discharge.
    """
    airborne_df = archive.filter(
        (F.col("state") == FLYING) & positive_or_null("battery_percent").isNotNull()
    )
    is_new_discharge = (
        F.expr("point.battery - before.battery") >= swap_threshold_pct
    ) | (F.expr("point.ms - before.ms") > max_gap_ms)
    samples = build_sample_timeline(airborne_df, battery=F.col("battery_percent"))
    return (
        samples.scan(
            point=F.struct("ms", "battery"), discharge_no=run_no(is_new_discharge)
        )
        .groupBy("flight_id", "discharge_no")
        .agg(
            F.count("*").alias("samples"),
            F.min("elapsed_s").alias("start_s"),
            F.max("elapsed_s").alias("end_s"),
            F.min_by("battery", "ms").alias("start_battery"),
            F.max_by("battery", "ms").alias("end_battery"),
            F.round(-60 * F.regr_slope("battery", "elapsed_s"), 6).alias(
                "drain_per_min"
            ),
        )
    )


def obstacle_approaches(
    archive: DataFrame, near_cm: float = 30.0, clear_cm: float = 50.0
) -> DataFrame:
    """Find episodes that start when the front range drops below `near_cm` and end when it reaches `clear_cm`."""
    samples = build_sample_timeline(
        archive.filter(positive_or_null("front_range_cm").isNotNull()), "front_range_cm"
    )
    distance = F.col("front_range_cm")
    ms = F.col("ms")
    is_clear = distance >= clear_cm
    marked_df = samples.scan(
        near_ms=running_last(F.when(distance < near_cm, ms)),
        clear_ms=previous_value(F.when(is_clear, ms)),
    )
    # The preceding clear reading is the grouping key for an episode's samples, including the one that ends it.
    return (
        marked_df.filter("near_ms > coalesce(clear_ms, -1)")
        .groupBy("flight_id", "clear_ms")
        .agg(
            F.min("elapsed_s").alias("start_s"),
            F.max(F.when(is_clear, F.col("elapsed_s"))).alias("cleared_s"),
            F.count_if(~is_clear).alias("samples"),
            F.min(distance).alias("min_range_cm"),
            F.min_by("elapsed_s", F.struct(distance, ms)).alias("closest_s"),
        )
        .drop("clear_ms")
    )


def touchdowns(archive: DataFrame, radius_ms: int = 1_000) -> DataFrame:
    """Return each landing-to-ready transition with the peak acceleration within `radius_ms` of it."""
    samples = samples_with_margin(
        archive,
        radius_ms,
        "state",
        accel=euclidean_norm(map(finite, ACCELERATION_COLUMNS)),
    )
    states_df = samples.scan(
        was_landing=previous_value(
            F.when(~F.col("in_margin"), F.col("state") == LANDING)
        )
    )
    is_touchdown = (
        (F.col("state") == READY) & F.col("was_landing") & ~F.col("in_margin")
    )
    # The rolling max needs a second sort, so filter to the samples near a touchdown first.
    nearby_samples = filter_near_marked(
        samples.with_rows(states_df), is_touchdown, radius_ms
    )
    return (
        rolling_max(nearby_samples, "accel", radius_ms, "peak")
        .filter(is_touchdown & F.isnotnull("peak"))
        .selectExpr(
            "flight_id", "elapsed_s AS touchdown_s", "round(peak, 6) AS peak_accel"
        )
    )


def hardest_landings(archive: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the `top_n` hardest touchdowns. Each task keeps its local top N, so only a few rows are ranked."""
    sort_keys = [F.desc("peak_accel"), "flight_id", "touchdown_s"]
    hardest_df = touchdowns(archive).orderBy(*sort_keys).limit(top_n)
    return hardest_df.select(
        F.row_number().over(Window.orderBy(*sort_keys)).alias("landing_rank"), "*"
    )
