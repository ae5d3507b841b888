"""Landing detection based on height and speed staying within thresholds for a minimum duration."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwake.functions.readings import finite
from rotorwake.functions.times import has_elapsed, to_milliseconds
from rotorwake.operators.samples import build_sample_timeline
from rotorwake.operators.skew import join_lookup
from rotorwake.operators.timeline import RunningAggregate, Timeline, row_no, run_start
from rotorwake.schemas import LOG_COLUMNS


@dataclass(frozen=True)
class LandingConfig:
    """Height, speed and duration thresholds for landing detection."""

    max_height_cm: float = 5.0
    max_speed_cms: float = 5.0
    hold_s: float = 3.0

    def is_landed(self, height: Column, speed: Column) -> Column:
        """Check height and speed against the thresholds. The "too near" sentinel passes; a null reading fails."""
        return F.coalesce(
            (height <= self.max_height_cm) & (speed <= self.max_speed_cms), F.lit(False)
        )


DEFAULT_LANDING_CONFIG = LandingConfig()


def detect_sustained_condition(
    timeline: Timeline,
    condition_col: str,
    seconds_col: str,
    hold_s: float,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Flag rows where the boolean `condition_col` has been true for `hold_s` seconds over consecutive rows.

    Adds the `sustained` flag and `since`, a struct with the order columns and `seconds_col` of the row
    where the condition last changed. Only a false row ends a streak; a time gap does not.
    Additional running `aggregates` are computed in the same pass.
    """
    point = F.struct(*dict.fromkeys((*timeline.order, seconds_col, condition_col)))
    has_changed = F.col(f"before.{condition_col}") != F.col(f"point.{condition_col}")
    scanned_df = timeline.scan(point=point, since=run_start(has_changed), **aggregates)
    hold_elapsed = has_elapsed(
        F.col(f"since.{seconds_col}"), F.col(seconds_col), hold_s
    )
    return scanned_df.withColumn("sustained", F.col(condition_col) & hold_elapsed)


def _find_first_triggers(
    timeline: Timeline, condition_col: str, seconds_col: str, hold_s: float
) -> DataFrame:
    """Return the order columns of each key's first `sustained` row as `trigger`, omitting keys without one."""
    sustained_df = detect_sustained_condition(
        timeline, condition_col, seconds_col, hold_s
    ).filter("sustained")
    return sustained_df.groupBy(*timeline.keys).agg(
        F.min(F.struct(*timeline.order)).alias("trigger")
    )


def _truncate_at_trigger(
    rows: DataFrame, triggers: DataFrame, timeline: Timeline
) -> DataFrame:
    sort_key = F.struct(*timeline.order)
    trigger = F.col("trigger")
    truncated_df = join_lookup(rows, triggers, timeline.keys, "left").filter(
        trigger.isNull() | (sort_key <= trigger)
    )
    return truncated_df.withColumn("is_trigger", sort_key.eqNullSafe(trigger)).drop(
        "trigger"
    )


def take_until_sustained(
    timeline: Timeline, condition_col: str, seconds_col: str, hold_s: float
) -> Timeline:
    """Truncate each key after its first `sustained` row, if any, and flag that row with `is_trigger`.

    Trigger detection reads only the columns it needs. The full rows are only filtered.
    """
    return timeline.with_rows(
        _truncate_at_trigger(
            timeline.rows,
            _find_first_triggers(timeline, condition_col, seconds_col, hold_s),
            timeline,
        )
    )


def _sample_is_landed(rule: LandingConfig) -> Column:
    return rule.is_landed(finite("height_cm"), finite("speed_cms"))


def landing_triggers(
    archive: DataFrame, rule: LandingConfig = DEFAULT_LANDING_CONFIG
) -> DataFrame:
    """Return each flight's first landing trigger, with sample counts up to (inclusive) and after it."""
    samples = build_sample_timeline(archive, landed=_sample_is_landed(rule))
    retained_count_sql = "coalesce(min(row_no) FILTER (WHERE sustained), count(*))"
    return (
        detect_sustained_condition(
            samples, "landed", "elapsed_s", rule.hold_s, row_no=row_no()
        )
        .groupBy("flight_id")
        .agg(
            F.expr("min(since.elapsed_s) FILTER (WHERE sustained) AS landed_since_s"),
            F.expr("min(elapsed_s) FILTER (WHERE sustained) AS trigger_s"),
            F.expr(f"{retained_count_sql} AS kept_samples"),
            F.expr(f"count(*) - {retained_count_sql} AS cut_samples"),
        )
    )


def truncate_after_landing(
    archive: DataFrame, rule: LandingConfig = DEFAULT_LANDING_CONFIG
) -> DataFrame:
    """Drop the samples after each flight's landing trigger. Flights without a trigger are not truncated."""
    samples = build_sample_timeline(archive, landed=_sample_is_landed(rule))
    triggers = _find_first_triggers(samples, "landed", "elapsed_s", rule.hold_s)
    truncated_df = _truncate_at_trigger(
        archive.withColumn("ms", to_milliseconds("elapsed_s")), triggers, samples
    )
    return truncated_df.select("flight_id", *LOG_COLUMNS, "is_trigger").distinct()
