"""Queries over the archive of flight samples."""

from pyspark.sql import DataFrame, SparkSession

from rotorwake.jobs.archive import export_archive, mask_archive
from rotorwake.operators import (
    cadence,
    correlations,
    episodes,
    landing,
    motion,
    quality,
    simplification,
    smoothing,
    statistics,
    summaries,
)
from rotorwake.plans.data_folder import ARCHIVE, archive, table_path
from rotorwake.storage import create_scratch_dir


def export_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each sample as a compact JSON line and return the lines."""
    return export_archive(
        spark,
        table_path(data_dir, ARCHIVE),
        create_scratch_dir(spark, "export"),
        keep_rows=True,
    )


def mask_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive with sentinel values and unknown colours replaced by null."""
    return mask_archive(
        spark, table_path(data_dir, ARCHIVE), create_scratch_dir(spark, "masked")
    )


def flight_summary_by_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise height, speed and yaw per flight."""
    return summaries.summary_by_flight(archive(spark, data_dir))


def daily_masked_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each local day, with and without device sentinel values."""
    return summaries.daily_summary(archive(spark, data_dir))


def elapsed_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile typical height and battery level by elapsed flight time."""
    return summaries.elapsed_time_profile(archive(spark, data_dir))


def speed_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the logged speed is inconsistent with the logged flow in each flight."""
    return quality.check_speed_consistency(archive(spark, data_dir))


def clock_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each flight's wall-clock drift and jumps relative to its elapsed time."""
    return quality.compute_clock_drift(archive(spark, data_dir))


def sensor_health_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed reads, sentinel values and the range of valid readings per day and sensor."""
    return quality.summarise_sensor_health(archive(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs in which a sensor repeats the same value while the drone is flying."""
    return quality.stuck_sensor_runs(archive(spark, data_dir))


def height_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find height readings that deviate sharply from neighbouring samples."""
    return quality.height_spikes(archive(spark, data_dir))


def landing_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first time in each flight that the drone has been low and stationary for three seconds."""
    return landing.landing_triggers(archive(spark, data_dir))


def truncate_after_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each flight where the auto-stop would have ended it."""
    return landing.truncate_after_landing(archive(spark, data_dir))


def cadence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well the logger maintained its 2 Hz sampling rate in each flight."""
    return cadence.cadence_report(archive(spark, data_dir))


def schedule_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where the logger fell behind and reset its sampling schedule."""
    return cadence.schedule_resets(archive(spark, data_dir))


def flight_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment flights into ground, takeoff, flying and landing phases."""
    return episodes.flight_phases(archive(spark, data_dir))


def battery_drain_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-flight discharge rate of each battery pack."""
    return episodes.battery_discharges(archive(spark, data_dir))


def obstacle_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes in which a drone came close to an obstacle ahead."""
    return episodes.obstacle_approaches(archive(spark, data_dir))


def hardest_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 hardest touchdowns."""
    return episodes.hardest_landings(archive(spark, data_dir))


def flight_kinematics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the climb rate, turn rate and unwrapped heading for each sample."""
    return motion.compute_kinematics(archive(spark, data_dir))


def resample_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample height and battery level at half-second intervals, filling short gaps."""
    return motion.resample(archive(spark, data_dir))


def flight_path_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flight's path length and displacement from its starting point."""
    return motion.compute_path_distance(archive(spark, data_dir))


def smooth_height(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kalman-filtered height and its variance for each sample."""
    return smoothing.smooth_height(archive(spark, data_dir))


def simplify_flight_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each flight path to within a 10 cm tolerance."""
    return simplification.simplify_paths(archive(spark, data_dir))


def sensor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between sensors."""
    return correlations.sensor_correlations(archive(spark, data_dir))


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles for each sensor."""
    return statistics.compute_sensor_quantiles(archive(spark, data_dir))


def sigma_clipped_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sensor statistics after removing outliers by iterative sigma clipping."""
    return statistics.sigma_clipped_summary(archive(spark, data_dir))
