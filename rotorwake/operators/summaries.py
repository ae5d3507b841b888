"""Summary statistics of height, speed and yaw: overall, per flight, per day and by elapsed time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwake.functions.evaluation import eval_once
from rotorwake.functions.readings import (
    finite_sql,
    is_sentinel,
    positive_or_null,
    valid_distance_or_null,
)
from rotorwake.functions.times import parse_timestamp
from rotorwake.operators.samples import deduplicate_samples, build_sample_timeline
from rotorwake.schemas import SUMMARY_INPUTS

PROFILE_BUCKET_S = 10

_IS_USABLE_SQL = " AND ".join(
    f"{finite_sql(name)} IS NOT NULL" for name in SUMMARY_INPUTS
)

# The seven summary statistics. Yaw is treated as a linear value even though the angle wraps around.
_STATISTICS = {
    "avg_height_cm": "avg(height_cm)",
    "min_height_cm": "min(height_cm)",
    "max_height_cm": "max(height_cm)",
    "avg_speed_cms": "avg(speed_cms)",
    "min_speed_cms": "min(speed_cms)",
    "max_speed_cms": "max(speed_cms)",
    "yaw_variance_deg2": "var_samp(angle_yaw_deg)",
}
STATISTICS_SCHEMA = ", ".join(f"{name} DOUBLE" for name in _STATISTICS)


def is_usable() -> Column:
    """Check that height, speed and yaw are all finite. Rows that fail are excluded from every statistic."""
    return F.expr(_IS_USABLE_SQL)


def statistics() -> list[Column]:
    """Return the seven summary aggregates over a group's usable rows. Sentinel values are included."""
    return [
        F.expr(f"{aggregate} FILTER (WHERE {_IS_USABLE_SQL}) AS {name}")
        for name, aggregate in _STATISTICS.items()
    ]


def summarise(rows: DataFrame) -> DataFrame:
    """Return a one-row summary of all rows, including duplicates. All statistics are null if no row is usable."""
    return rows.agg(*statistics())


def summarise_with_counts(rows: DataFrame) -> DataFrame:
    """Return total and usable row counts followed by the `summarise` statistics. Supports streaming DataFrames."""
    return rows.agg(
        F.count("*").alias("rows_seen"),
        F.count_if(is_usable()).alias("rows_used"),
        *statistics(),
    )


def summary_by_flight(archive: DataFrame) -> DataFrame:
    """Summarise each flight's deduplicated samples. Flights with no usable samples have null statistics."""
    return (
        deduplicate_samples(archive, *SUMMARY_INPUTS)
        .groupBy("flight_id")
        .agg(
            F.count("*").alias("samples"),
            F.count_if(is_usable()).alias("used_samples"),
            *statistics(),
        )
    )


def daily_summary(archive: DataFrame) -> DataFrame:
    """Summarise each local day in two variants: `raw`, and `masked`, which excludes samples with a sentinel height."""
    local_day = F.when(
        parse_timestamp("ts_iso").isNotNull(),
        F.expr("try_cast(left(ts_iso, 10) AS DATE)"),
    )
    dated_df = (
        archive.filter(is_usable())
        .withColumn("local_day", eval_once(local_day))
        .filter("local_day IS NOT NULL")
    )
    variants = F.when(is_sentinel("height_cm"), F.lit(["raw"])).otherwise(
        F.lit(["raw", "masked"])
    )
    return (
        deduplicate_samples(dated_df, "local_day", *SUMMARY_INPUTS)
        .withColumn("variant", F.explode(variants))
        .groupBy("local_day", "variant")
        .agg(
            F.count_distinct("flight_id").alias("flights"),
            F.count("*").alias("samples"),
            *(F.expr(aggregate).alias(name) for name, aggregate in _STATISTICS.items()),
        )
    )


def elapsed_time_profile(archive: DataFrame) -> DataFrame:
    """Average height and battery in ten-second elapsed time buckets, first per flight and then across flights."""
    samples = build_sample_timeline(
        archive,
        height=valid_distance_or_null("height_cm"),
        battery=positive_or_null("battery_percent"),
    )
    bucket = F.expr(
        f"ms DIV {PROFILE_BUCKET_S * 1000} * {PROFILE_BUCKET_S} AS bucket_s"
    )
    return (
        samples.rows.groupBy("flight_id", bucket)
        .agg(F.avg("height").alias("height"), F.avg("battery").alias("battery"))
        .groupBy("bucket_s")
        .agg(
            F.count("*").alias("flights"),
            F.avg("height").alias("avg_height_cm"),
            F.stddev_samp("height").alias("sd_height_cm"),
            F.avg("battery").alias("avg_battery"),
        )
    )
