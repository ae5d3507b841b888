"""Archive data quality: cleaning, export, and sensor and clock checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorwake.functions.evaluation import eval_once
from rotorwake.functions.json_text import (
    to_json_object_raw,
    to_json_values,
    pack_numbers,
    unpack_numbers,
)
from rotorwake.functions.readings import (
    finite,
    coalesce_finite,
    is_sentinel,
    planar_speed,
    fast_round,
    total,
    valid_distance_or_null,
    valid,
)
from rotorwake.functions.times import (
    to_milliseconds,
    parse_timestamp,
    utc_day,
    utc_offset_minutes,
)
from rotorwake.operators.samples import (
    deduplicate_samples,
    build_sample_timeline,
    deduplicate_full_samples,
)
from rotorwake.operators.surroundings import (
    drop_margin,
    rolling_median,
    samples_with_margin,
)
from rotorwake.operators.timeline import previous_value, row_no, run_start
from rotorwake.schemas import (
    COLOR_COLUMNS,
    FLYING,
    LOG_COLUMNS,
    RANGE_SENSORS,
    SENSORS,
    STRING_COLUMNS,
    UNKNOWN_COLOR,
)

SPEED_TOLERANCE_CMS = 0.002
CLOCK_JUMP_MS = 2_000
STUCK_CHECKED_SENSORS = ("height_cm", "flow_vx_cms", "flow_vy_cms", "rel_z", "accel_z")


def mask_sentinels(archive: DataFrame) -> DataFrame:
    """Deduplicate samples and replace sentinels, unknown colours and missing readings with null.

    `masked_count` is the number of sentinels and unknown colours in the row.
    """
    mask_flags = [is_sentinel(name) for name in RANGE_SENSORS]
    mask_flags += [F.col(name).eqNullSafe(UNKNOWN_COLOR) for name in COLOR_COLUMNS]
    cleaned_columns = {name: valid(name) for name in SENSORS}
    cleaned_columns |= {
        name: F.nullif(name, F.lit(UNKNOWN_COLOR)) for name in COLOR_COLUMNS
    }
    cleaned_columns["masked_count"] = total(flag.cast("int") for flag in mask_flags)
    return deduplicate_full_samples(archive).withColumns(cleaned_columns)


def sample_json_lines(archive: DataFrame, every_n: int = 1) -> DataFrame:
    """Serialise every Nth sample of each flight as a compact JSON object of the 22 log columns, including nulls."""
    if every_n < 1:
        raise ValueError(f"every_n must be at least 1, not {every_n}")
    # Row numbering shuffles every sample, so pack the readings and keep `elapsed_s` only if `ms` cannot restore it.
    elapsed_s = F.col("elapsed_s")
    samples = build_sample_timeline(
        archive,
        *STRING_COLUMNS,
        packed=pack_numbers([finite(name) for name in SENSORS]),
        exact_s=F.when(
            (elapsed_s != to_milliseconds("elapsed_s") / 1000) | (elapsed_s == 0),
            elapsed_s,
        ),
    )
    readings = F.col("readings")
    json_fields = {
        name: readings[SENSORS.index(name)] if name in SENSORS else to_json_values(name)
        for name in LOG_COLUMNS
    }
    return (
        samples.scan(row_no=row_no())
        .filter(F.col("row_no") % every_n == 0)
        .withColumn("elapsed_s", F.expr("coalesce(exact_s, ms / 1000)"))
        .withColumn("readings", eval_once(unpack_numbers("packed", len(SENSORS))))
        .select(
            "flight_id",
            "row_no",
            "elapsed_s",
            to_json_object_raw(json_fields).alias("json_line"),
        )
    )


def check_speed_consistency(
    archive: DataFrame, tolerance_cms: float = SPEED_TOLERANCE_CMS
) -> DataFrame:
    """Count each flight's logged speeds that are missing, negative or inconsistent with the optical flow magnitude."""
    expected_speed = planar_speed(
        coalesce_finite("flow_vx_cms", default=0.0),
        coalesce_finite("flow_vy_cms", default=0.0),
    )
    samples = deduplicate_samples(
        archive,
        speed=finite("speed_cms"),
        error=F.abs(finite("speed_cms") - expected_speed),
    )
    exceeds_tolerance = F.col("error") > tolerance_cms
    return samples.groupBy("flight_id").agg(
        F.count("*").alias("samples"),
        F.count_if(F.isnull("speed")).alias("missing_speeds"),
        F.count_if(exceeds_tolerance).alias("wrong_speeds"),
        F.count_if(F.col("speed") < 0).alias("negative_speeds"),
        F.max(F.when(exceeds_tolerance, F.col("error"))).alias("max_error_cms"),
    )


def compute_clock_drift(
    archive: DataFrame, jump_threshold_ms: int = CLOCK_JUMP_MS
) -> DataFrame:
    """Compute each flight's total wall-clock drift relative to elapsed time, and count its clock jumps."""
    samples = build_sample_timeline(
        archive, time=parse_timestamp("ts_iso"), utc_offset=utc_offset_minutes("ts_iso")
    )
    clock_skew_df = samples.rows.withColumn(
        "skew_ms", F.expr("floor((unix_micros(time) + 500) / 1000D) - ms")
    )
    non_null_filter_sql = "FILTER (WHERE time IS NOT NULL)"
    return (
        samples.with_rows(clock_skew_df)
        .scan(skew_before=previous_value("skew_ms"))
        .groupBy("flight_id")
        .agg(
            F.count_if(F.isnull("time")).alias("untimed"),
            F.expr(f"min_by(time, ms) {non_null_filter_sql} AS first_time"),
            F.expr(f"max_by(time, ms) {non_null_filter_sql} AS last_time"),
            F.expr(
                f"(max_by(skew_ms, ms) {non_null_filter_sql} - min_by(skew_ms, ms) {non_null_filter_sql}) / 1000D AS drift_s"
            ),
            F.expr(
                f"count_if(abs(skew_ms - skew_before) > {jump_threshold_ms}) AS clock_jumps"
            ),
            # The collected set is bounded: there are only 2,161 offsets within 18 hours of UTC.
            F.expr(
                f"bigint(size(collect_set(utc_offset) {non_null_filter_sql})) AS utc_offsets"
            ),
        )
    )


def summarise_sensor_health(archive: DataFrame) -> DataFrame:
    """Summarise failed reads, sentinels, the valid range and flights with no valid reading, per UTC day and sensor."""
    samples = build_sample_timeline(
        archive.withColumn("time", parse_timestamp("ts_iso")),
        *SENSORS,
        utc_day=utc_day("time"),
    )
    sensor_stats = [
        F.struct(
            F.lit(name).alias("sensor"),
            (
                F.count_if(is_sentinel(name)) if name in RANGE_SENSORS else F.expr("0L")
            ).alias("sentinels"),
            F.count(reading).alias("valid"),
            F.min(reading).alias("least"),
            F.max(reading).alias("greatest"),
        )
        for name, reading in zip(SENSORS, map(valid, SENSORS))
    ]
    return (
        samples.rows.groupBy("flight_id", "utc_day")
        .agg(F.count("*").alias("samples"), F.array(*sensor_stats).alias("health"))
        .selectExpr("utc_day", "samples", "inline_outer(health)")
        .groupBy("utc_day", "sensor")
        .agg(
            F.expr("sum(samples - sentinels - valid) AS missing_count"),
            F.expr("sum(sentinels) AS sentinel_count"),
            F.expr("sum(valid) AS valid_count"),
            F.expr("min(least) AS min_valid"),
            F.expr("max(greatest) AS max_valid"),
            F.expr("count_if(valid = 0) AS dead_flights"),
        )
    )


def stuck_sensor_runs(archive: DataFrame, min_samples: int = 10) -> DataFrame:
    """Find runs of at least `min_samples` (2 or more) identical sensor readings while the drone is flying."""
    if min_samples < 2:
        raise ValueError(f"min_samples must be at least 2, not {min_samples}")
    sensors = STUCK_CHECKED_SENSORS
    is_flying = F.col("state") == FLYING
    is_unchanged_sql = {
        name: f"coalesce(before.{name} = point.{name}, false)" for name in sensors
    }
    scanned_df = build_sample_timeline(
        archive, **{name: F.when(is_flying, valid(name)) for name in sensors}
    ).scan(
        point=F.struct("elapsed_s", *sensors),
        **{
            f"{name}_since": run_start(
                F.expr(f"NOT {is_unchanged_sql[name]}"), "elapsed_s"
            )
            for name in sensors
        },
    )
    stack_args_sql = ", ".join(
        f"'{name}', {name}, {name}_since, {is_unchanged_sql[name]}" for name in sensors
    )
    unpivot_sql = (
        f"stack({len(sensors)}, {stack_args_sql}) AS (sensor, value, start_s, repeats)"
    )
    # Only repeated readings are shuffled, so add 1 to each count for the run's first sample.
    return (
        scanned_df.selectExpr("flight_id", "elapsed_s", unpivot_sql)
        .filter("repeats")
        .groupBy("flight_id", "sensor", "start_s")
        .agg(
            F.max("elapsed_s").alias("end_s"),
            F.expr("count(*) + 1 AS samples"),
            F.max("value").alias("stuck_value"),
        )
        .filter(F.col("samples") >= min_samples)
    )


def height_spikes(
    archive: DataFrame,
    half_window_ms: int = 2_500,
    min_neighbours: int = 5,
    threshold_cm: float = 30.0,
) -> DataFrame:
    """Find heights more than `threshold_cm` from the rolling median over `half_window_ms` on either side."""
    samples = samples_with_margin(
        archive.filter(valid_distance_or_null("height_cm").isNotNull()),
        half_window_ms,
        "height_cm",
    )
    deviation = F.abs(F.col("height_cm") - F.col("median"))
    return (
        drop_margin(rolling_median(samples, "height_cm", half_window_ms))
        .filter(
            (F.col("count") >= min_neighbours)
            & (fast_round(deviation, 3) > threshold_cm)
        )
        .selectExpr(
            "flight_id",
            "elapsed_s",
            "height_cm",
            "median AS median_cm",
            "count AS neighbours",
        )
    )
