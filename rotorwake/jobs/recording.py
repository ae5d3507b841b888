"""Jobs that convert sensor polls into CSV flight logs."""

from pyspark.sql import DataFrame, SparkSession

from rotorwake.operators import recording
from rotorwake.operators.landing import DEFAULT_LANDING_CONFIG, LandingConfig
from rotorwake.sinks.named_files import write_flight_logs
from rotorwake.sources.tables import read_polls
from rotorwake.storage import materialise


def record_logs(
    spark: SparkSession,
    polls_path: str,
    output_folder: str,
    crlf: bool = True,
    keep_rows: bool = False,
) -> DataFrame:
    """Write each run's polls as a 22-column CSV log and return the rows.

    Set `keep_rows` to materialise the result and avoid recomputing it if it will be read afterwards.
    """
    log_rows_df = recording.to_log_rows(
        recording.number_polls(read_polls(spark, polls_path))
    )
    if keep_rows:
        log_rows_df = materialise(log_rows_df)
    write_flight_logs(log_rows_df, output_folder, crlf)
    return log_rows_df.drop("row_no")


def record_logs_until_stop(
    spark: SparkSession,
    polls_path: str,
    output_folder: str,
    time_limit_s: float | None = recording.TIME_LIMIT_S,
    stop_when_landed: bool = True,
    max_height_cm: float = DEFAULT_LANDING_CONFIG.max_height_cm,
    max_speed_cms: float = DEFAULT_LANDING_CONFIG.max_speed_cms,
    hold_s: float = DEFAULT_LANDING_CONFIG.hold_s,
    crlf: bool = True,
) -> DataFrame:
    """Record each run until the optional time limit is reached or the drone lands, and return the stop reasons."""
    landing_config = (
        LandingConfig(max_height_cm, max_speed_cms, hold_s)
        if stop_when_landed
        else None
    )
    polls_df = materialise(
        recording.truncate_polls_at_stop(
            read_polls(spark, polls_path), time_limit_s, landing_config
        )
    )
    write_flight_logs(recording.to_log_rows(polls_df), output_folder, crlf)
    return recording.build_stop_report(polls_df)
