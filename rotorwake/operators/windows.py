"""Event averages over tumbling, epoch-aligned, half-open event-time windows.

All operators partially aggregate before the shuffle, so a hot window or drone costs one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwake.functions.times import resolve_ambiguous_time
from rotorwake.schemas import WINDOW_MEASURES, WINDOW_S, WINDOW_SCHEMA

# Incrementally updated windows store sums and counts, which can be merged exactly, unlike means.
TOTAL_COLUMNS = (
    "event_count",
    *(
        f"{agg_func}_{measure}"
        for measure in WINDOW_MEASURES
        for agg_func in ("sum", "count")
    ),
)
MERGEABLE_WINDOW_SCHEMA = f"{WINDOW_SCHEMA}, " + ", ".join(
    f"{name} {'DOUBLE' if name.startswith('sum_') else 'BIGINT'}"
    for name in TOTAL_COLUMNS
)

ROLLUP_WIDTHS_S = (60, 3_600, 86_400)
LEGACY_ZONE = "America/New_York"
MIN_STEADINESS = 0.001


def _aggregate_by_window(
    events: DataFrame, by: Sequence[str], width_s: int, *aggregates: Column
) -> DataFrame:
    grouped = events.groupBy(*by, F.window("event_time", f"{width_s} seconds")).agg(
        *aggregates
    )
    return grouped.selectExpr(
        *by,
        "window.start AS start_time",
        "window.end AS end_time",
        *grouped.columns[len(by) + 1 :],
    )


def _mean_and_count_aggregates() -> list[Column]:
    return [
        *(F.expr(f"avg({name}) AS avg_{name}") for name in WINDOW_MEASURES),
        F.expr("count(*) AS event_count"),
    ]


def window_averages(
    events: DataFrame, by: Sequence[str] = (), width_s: int = WINDOW_S
) -> DataFrame:
    """Compute each measure's mean and the `event_count`, grouped by window and any `by` columns.

    Means ignore nulls and are null if all values are null. Yaw uses an arithmetic, not circular, mean.
    """
    return _aggregate_by_window(events, by, width_s, *_mean_and_count_aggregates())


def window_totals(
    events: DataFrame, by: Sequence[str] = (), width_s: int = WINDOW_S
) -> DataFrame:
    """Compute `TOTAL_COLUMNS` per window, from which `averages_from_totals` reproduces `window_averages`."""
    totals = (
        F.expr(f"{agg_func}({name}) AS {agg_func}_{name}")
        for name in WINDOW_MEASURES
        for agg_func in ("sum", "count")
    )
    return _aggregate_by_window(
        events, by, width_s, F.expr("count(*) AS event_count"), *totals
    )


def sum_totals() -> list[Column]:
    """Return aggregate expressions that sum each of the `TOTAL_COLUMNS`."""
    return [F.expr(f"sum({name}) AS {name}") for name in TOTAL_COLUMNS]


def averages_from_totals() -> list[Column]:
    """Derive the five means from `TOTAL_COLUMNS`. A mean is null if its measure has no values."""
    return [
        F.expr(f"try_divide(sum_{name}, count_{name}) AS avg_{name}")
        for name in WINDOW_MEASURES
    ]


def merge_totals(
    existing_df: DataFrame, updates_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return merged totals for only the windows in `updates_df`, counting new events in `added_count`."""
    join_keys = [*by, "start_time"]
    matched_df = existing_df.join(
        updates_df.select(*join_keys), join_keys, "left_semi"
    ).select(*updates_df.columns)
    combined_df = updates_df.withColumn(
        "added_count", F.col("event_count")
    ).unionByName(matched_df, allowMissingColumns=True)
    return combined_df.groupBy(*join_keys, "end_time").agg(
        *sum_totals(), F.sum("added_count").alias("added_count")
    )


def window_rollups(
    events: DataFrame, widths_s: Sequence[int] = ROLLUP_WIDTHS_S
) -> DataFrame:
    """Roll up the 10-second totals into averages at several window widths, reading the events only once."""
    if any(width <= 0 or width % WINDOW_S for width in widths_s):
        raise ValueError(
            f"widths must be positive multiples of {WINDOW_S} s, not {widths_s}"
        )
    start_s = F.expr(
        "unix_seconds(start_time) - pmod(unix_seconds(start_time), width_s) AS start_s"
    )
    return (
        window_totals(events)
        .withColumn("width_s", F.explode(F.lit(sorted(set(widths_s)))))
        .groupBy("width_s", start_s)
        .agg(*sum_totals(), F.count("*").alias("active_windows"))
        .select(
            "width_s",
            F.expr("timestamp_seconds(start_s) AS start_time"),
            F.expr("timestamp_seconds(start_s + width_s) AS end_time"),
            *averages_from_totals(),
            "event_count",
            "active_windows",
        )
    )


def legacy_window_averages(
    events: DataFrame, time_zone: str = LEGACY_ZONE
) -> DataFrame:
    """Reproduce legacy windows, whose timestamps were round-tripped through local time strings in `time_zone`.

    The round trip mapped the second occurrence of the repeated DST fall-back hour onto the first.
    `shifted_count` is the number of shifted events in each window.
    """
    resolved_time = resolve_ambiguous_time("event_time", time_zone)
    shifted_df = events.select(
        resolved_time.alias("event_time"),
        (resolved_time != F.col("event_time")).alias("moved"),
        *WINDOW_MEASURES,
    )
    return _aggregate_by_window(
        shifted_df,
        (),
        WINDOW_S,
        *_mean_and_count_aggregates(),
        F.count_if("moved").alias("shifted_count"),
    )


def circular_yaw_windows(events: DataFrame) -> DataFrame:
    """Compute the circular mean heading per drone and window: 179 and -179 degrees average to 180, not 0.

    `steadiness` is the mean resultant length. The heading is null when that length is close to 0.
    """
    means = _aggregate_by_window(
        events.filter("yaw IS NOT NULL"),
        ["msg_key"],
        WINDOW_S,
        F.count("*").alias("yaw_count"),
        F.avg("yaw").alias("avg_yaw"),
        F.expr("avg(sin(radians(yaw % 360))) AS east"),
        F.expr("avg(cos(radians(yaw % 360))) AS north"),
    )
    resultant_length = F.hypot("east", "north")
    heading = F.expr("round(pmod(degrees(atan2(east, north)), 360), 6) % 360")
    return means.select(
        "msg_key",
        "start_time",
        "yaw_count",
        "avg_yaw",
        F.when(resultant_length >= MIN_STEADINESS, heading).alias("heading_deg"),
        F.round(resultant_length, 6).alias("steadiness"),
    )
