"""Queries that fit a model to the archive."""

from pyspark.sql import DataFrame, SparkSession

from rotorwake.models import (
    anomalies,
    flight_state,
    flight_styles,
    manoeuvres,
    regressions,
)
from rotorwake.plans.data_folder import archive


def similar_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each flight's five nearest neighbours by flying style."""
    return flight_styles.similar_flights(archive(spark, data_dir))


def cluster_flight_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster flights into four flying styles."""
    return flight_styles.flight_styles(archive(spark, data_dir))


def learn_flight_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sample's flight state from its sensor readings."""
    return flight_state.learn_flight_state(archive(spark, data_dir))


def learn_missing_height(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate height without using the range sensors."""
    return regressions.learn_missing_height(archive(spark, data_dir))


def learn_battery_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a flying drone's battery level 30 seconds ahead."""
    return regressions.learn_battery_forecast(archive(spark, data_dir))


def sensor_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each sample's attitude and acceleration are for its flight state."""
    return anomalies.anomaly_scores(archive(spark, data_dir))


def discover_manoeuvres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect recurring manoeuvres, such as spins, dashes and climbs, and locate each occurrence."""
    return manoeuvres.discover_manoeuvres(archive(spark, data_dir))
