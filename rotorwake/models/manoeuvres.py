"""Discover recurring manoeuvres by clustering short time slices on their motion features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorwake.functions.readings import finite, heading_delta, valid_distance_or_null
from rotorwake.models.clustering import fit_clusters
from rotorwake.models.fitting import clamp
from rotorwake.operators.motion import MAX_GAP_MS
from rotorwake.operators.surroundings import (
    drop_margin,
    shift_within,
    samples_with_margin,
)
from rotorwake.operators.timeline import Timeline, run_no
from rotorwake.schemas import FLYING, LANDING, TAKING_OFF
from rotorwake.storage import materialise

SLICE_MS = 2_000

# Motion feature -> (reference rate for scaling, label when positive, label when negative).
_MOTIONS = {
    "climb_cms": (15.0, "climb", "descent"),
    "turn_dps": (45.0, "spin", "spin"),
    "speed_cms": (50.0, "dash", "dash"),
}
_LABEL_THRESHOLD = 0.7  # fraction of the reference rate
_FEATURE_CAP = (
    3.0  # multiple of the reference rate; stops an outlier from forming its own cluster
)
_MAX_SPEED_CMS = 1_000.0  # anything faster is an optical flow sensor error
_AIRBORNE_CM = 10.0


def _label_cluster(centroid: Sequence[float]) -> str:
    """Build a cluster label from the centroid's dominant motions, strongest first."""
    ranked_motions = sorted(
        zip(centroid, _MOTIONS.values()), key=lambda motion: -abs(motion[0])
    )
    labels = [
        pos_label if rate > 0 else neg_label
        for rate, (_, pos_label, neg_label) in ranked_motions
        if abs(rate) >= _LABEL_THRESHOLD
    ]
    return " with ".join(labels) or (
        "cruise" if centroid[-1] >= _LABEL_THRESHOLD / 2 else "hover"
    )


def _aggregate_slices(archive: DataFrame) -> Timeline:
    """Aggregate airborne samples into two-second slices with climb rate, turn rate and speed."""
    is_airborne = F.coalesce(
        F.col("state").isin(TAKING_OFF, FLYING, LANDING),
        valid_distance_or_null("height_cm") > _AIRBORNE_CM,
    )
    samples = samples_with_margin(
        archive.filter(is_airborne),
        MAX_GAP_MS,
        height=valid_distance_or_null("height_cm"),
        yaw=finite("angle_yaw_deg"),
        speed=F.when(
            F.col("speed_cms").between(0.0, _MAX_SPEED_CMS), F.col("speed_cms")
        ),
    )
    previous = {
        name: shift_within(samples, name, -1, MAX_GAP_MS)
        for name in ("ms", "height", "yaw")
    }
    interval_s = (F.col("ms") - previous["ms"]) / 1000
    rates_df = samples.rows.withColumns(
        {
            "climb": (F.col("height") - previous["height"]) / interval_s,
            "turn": heading_delta(previous["yaw"], F.col("yaw")) / interval_s,
        }
    )
    slices_df = (
        drop_margin(rates_df)
        .groupBy(*samples.block_keys, F.expr(f"ms DIV {SLICE_MS} * {SLICE_MS} AS ms"))
        .agg(
            F.expr("min(elapsed_s) AS start_s"),
            F.expr("max(elapsed_s) AS end_s"),
            F.expr("count(*) AS samples"),
            F.expr("median(climb) AS climb_cms"),
            F.expr("abs(avg(turn)) AS turn_dps"),
            F.expr("avg(speed) AS speed_cms"),
        )
        .dropna(how="all", subset=list(_MOTIONS))
    )
    return samples.with_rows(materialise(slices_df))


def discover_manoeuvres(archive: DataFrame, kinds: int = 8) -> DataFrame:
    """Cluster slices into `kinds` manoeuvre types and return each occurrence with its label and mean rates.

    Slices from all flights are clustered together. Consecutive slices in the same cluster form one occurrence.
    """
    features = [
        F.coalesce(
            clamp(F.col(name) / reference_rate, -_FEATURE_CAP, _FEATURE_CAP), F.lit(0.0)
        )
        for name, (reference_rate, _, _) in _MOTIONS.items()
    ]
    slices = _aggregate_slices(archive)
    clustered_df, centroids = fit_clusters(slices.rows, features, kinds, tolerance=0.02)
    is_new_occurrence = F.expr(
        f"before.cluster <> point.cluster OR point.ms - before.ms > {SLICE_MS}"
    )
    labels = F.lit([_label_cluster(centroid) for centroid in centroids]).cast(
        "array<string>"
    )
    return (
        slices.with_rows(clustered_df)
        .scan(point=F.struct("ms", "cluster"), occurrence_no=run_no(is_new_occurrence))
        .groupBy("flight_id", "occurrence_no", F.col("cluster").alias("manoeuvre_id"))
        .agg(
            F.get(labels, F.min("cluster")).alias("manoeuvre"),
            F.min("start_s").alias("start_s"),
            F.max("end_s").alias("end_s"),
            F.sum("samples").alias("samples"),
            *(F.avg(name).alias(name) for name in _MOTIONS),
        )
    )
