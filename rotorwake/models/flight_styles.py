"""Nearest-neighbour search and flight style clustering on per-flight features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorwake.functions.readings import valid
from rotorwake.models.clustering import fit_clusters
from rotorwake.models.fitting import standardise
from rotorwake.operators.neighbours import CELL_CAPACITY, find_nearest_neighbours
from rotorwake.operators.samples import deduplicate_samples
from rotorwake.schemas import FLYING
from rotorwake.storage import materialise

MIN_SAMPLES = 10

_READINGS = (
    "height_cm",
    "speed_cms",
    "angle_roll_deg",
    "angle_pitch_deg",
    "angle_yaw_deg",
)
_FEATURES = {
    "mean_height_cm": "avg(height_cm)",
    "mean_log_speed": "avg(log1p(abs(speed_cms)))",
    "mean_tilt_deg": "avg(abs(angle_roll_deg) + abs(angle_pitch_deg))",
    "yaw_sd_deg": "stddev_samp(angle_yaw_deg)",
}


def flight_features(archive: DataFrame) -> DataFrame:
    """Compute four features for each flight with at least `MIN_SAMPLES` complete airborne samples."""
    airborne_df = archive.filter(F.col("state") == FLYING).withColumns(
        {name: valid(name) for name in _READINGS}
    )
    return (
        deduplicate_samples(airborne_df.dropna(subset=_READINGS), *_READINGS)
        .groupBy("flight_id")
        .agg(
            F.count("*").alias("samples"),
            *(F.expr(agg_sql).alias(name) for name, agg_sql in _FEATURES.items())
        )
        .filter(F.col("samples") >= MIN_SAMPLES)
        .drop("samples")
    )


def similar_flights(
    archive: DataFrame, num_neighbours: int = 5, cell_capacity: int = CELL_CAPACITY
) -> DataFrame:
    """Find each flight's `num_neighbours` exact nearest neighbours in the standardised feature space."""
    features_df = materialise(flight_features(archive))
    scaled_df = features_df.withColumns(
        dict(zip(_FEATURES, standardise(features_df, list(_FEATURES))))
    )
    neighbours_df = find_nearest_neighbours(
        scaled_df, "flight_id", list(_FEATURES), num_neighbours, cell_capacity
    )
    return neighbours_df.withColumnRenamed("neighbour", "similar_flight_id")


def flight_styles(archive: DataFrame, num_styles: int = 4) -> DataFrame:
    """Return each flight's features and `style_id`, its k-means cluster on the standardised features."""
    features_df = materialise(flight_features(archive))
    clustered_df, _ = fit_clusters(
        features_df, standardise(features_df, list(_FEATURES)), num_styles
    )
    return clustered_df.withColumnRenamed("cluster", "style_id")
