"""Motion derived from consecutive samples: rates, fixed-interval resampling and distance flown."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwake.functions.readings import (
    all_finite,
    finite,
    heading_delta,
    valid_distance_or_null,
    euclidean_norm,
)
from rotorwake.operators.samples import build_sample_timeline
from rotorwake.operators.timeline import (
    Timeline,
    running_first,
    previous_value,
    running_step_sum,
)
from rotorwake.schemas import POSITION_COLUMNS

# Longer gaps between readings are excluded from interpolation and path length.
MAX_GAP_MS = 5_000


def _reading_struct(name: str) -> Column:
    """Return an (`ms`, `value`) struct for a column, or null where the column is null."""
    return F.when(F.isnotnull(name), F.struct("ms", F.col(name).alias("value")))


def compute_kinematics(archive: DataFrame) -> DataFrame:
    """Compute the climb rate, turn rate and unwrapped heading of each sample.

    Each valid reading is compared with the previous valid one, regardless of the time gap.
    """
    yaw_delta = heading_delta(F.col("before.value"), F.col("point.value"))
    scanned_df = build_sample_timeline(
        archive, height=valid_distance_or_null("height_cm"), yaw=finite("angle_yaw_deg")
    ).scan(
        point=_reading_struct("yaw"),
        heading=running_step_sum(F.coalesce(yaw_delta, "point.value")),
        height_before=previous_value(_reading_struct("height")),
    )
    return scanned_df.select(
        "flight_id",
        "elapsed_s",
        F.expr(
            "(height - height_before.value) / ((ms - height_before.ms) / 1000D) AS climb_cms"
        ),
        (yaw_delta / F.expr("(ms - before.ms) / 1000D")).alias("turn_rate_dps"),
        F.expr("if(yaw IS NULL, NULL, heading) AS unwrapped_yaw_deg"),
    )


def resample(
    archive: DataFrame, step_ms: int = 500, max_gap_ms: int = MAX_GAP_MS
) -> DataFrame:
    """Resample height and battery to multiples of `step_ms`, interpolating linearly over gaps up to `max_gap_ms`."""
    readings = {
        "height_cm": valid_distance_or_null("height_cm"),
        "battery_percent": F.nullif(finite("battery_percent"), F.lit(0.0)),
    }
    previous_readings = {
        f"{name}_before": previous_value(_reading_struct(name)) for name in readings
    }
    samples = build_sample_timeline(archive, **readings).scan(**previous_readings)
    stack_args_sql = ", ".join(f"'{name}', {name}, {name}_before" for name in readings)
    # Each reading generates the grid points after the previous reading, up to and including its own time.
    first_grid_index_sql = f"if(ms - before.ms <= {max_gap_ms}, before.ms + {step_ms}, ms + {step_ms - 1}) DIV {step_ms}"
    return (
        samples.selectExpr(
            "flight_id",
            "ms",
            f"stack({len(readings)}, {stack_args_sql}) AS (sensor, value, before)",
        )
        .selectExpr("*", f"{first_grid_index_sql} * {step_ms} AS from_ms")
        .filter("value IS NOT NULL AND from_ms <= ms")
        .selectExpr("*", f"explode(sequence(from_ms, ms, {step_ms})) AS grid_ms")
        .selectExpr(
            "flight_id",
            "sensor",
            "grid_ms / 1000D AS grid_s",
            """if(grid_ms = ms, value, before.value + (value - before.value) * (grid_ms - before.ms) / (ms - before.ms))
                AS reading""",
            "grid_ms <> ms AS interpolated",
        )
    )


def get_path_points(archive: DataFrame) -> Timeline:
    """Return a timeline of the samples whose position coordinates are all finite."""
    return build_sample_timeline(
        archive.filter(all_finite(POSITION_COLUMNS)), *POSITION_COLUMNS
    )


def compute_path_distance(
    archive: DataFrame, max_gap_ms: int = MAX_GAP_MS
) -> DataFrame:
    """Compute each flight's path length, excluding gaps over `max_gap_ms`, and its net and maximum displacement."""

    def distance_from(point_col: str) -> Column:
        return euclidean_norm(
            F.expr(f"{axis} - {point_col}.{axis}") for axis in POSITION_COLUMNS
        )

    point = F.struct("ms", *POSITION_COLUMNS)
    is_gap = F.expr(f"ms - before.ms > {max_gap_ms}")
    return (
        get_path_points(archive)
        .scan(before=previous_value(point), origin=running_first(point))
        .withColumn("radius", distance_from("origin"))
        .groupBy("flight_id")
        .agg(
            F.count("*").alias("points"),
            F.count_if(is_gap).alias("breaks"),
            F.sum(F.when(~is_gap, distance_from("before")).otherwise(0.0)).alias(
                "path_cm"
            ),
            F.max_by("radius", "ms").alias("net_cm"),
            F.max("radius").alias("max_radius_cm"),
        )
    )
