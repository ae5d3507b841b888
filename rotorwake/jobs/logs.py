"""Jobs that process CSV flight logs. `log_path` is a folder, a glob or a file table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwake.functions.file_names import is_csv, is_log
from rotorwake.jobs.reporting import log_value_counts, log_rows
from rotorwake.operators import logs
from rotorwake.operators.summaries import summarise
from rotorwake.schemas import SUMMARY_INPUTS
from rotorwake.sinks.named_files import put_objects
from rotorwake.sinks.tables import preview, write_table
from rotorwake.sources.files import content_column, open_files, read_pages
from rotorwake.storage import materialise, validate_output_path

KEY_PREFIX = "drone-logs/"  # Default object key prefix for uploaded logs


def summarise_logs(spark: SparkSession, log_path: str) -> DataFrame:
    """Print and return a summary of height, speed and yaw across all logs, parsing each with its own header."""
    summary_df = materialise(
        summarise(
            logs.parse_numeric_columns(
                read_pages(spark, log_path, is_log()), SUMMARY_INPUTS
            )
        )
    )
    preview(summary_df)
    return summary_df


def list_log_files(spark: SparkSession, log_path: str) -> DataFrame:
    """List every file in the log folders with its type, flight, size, record count and status."""
    return logs.build_file_inventory(read_pages(spark, log_path))


def list_headers(spark: SparkSession, log_path: str) -> DataFrame:
    """List the distinct CSV headers and how each differs from the current schema."""
    return logs.header_variants(read_pages(spark, log_path, is_csv()))


def harmonise_logs(spark: SparkSession, log_path: str, output_path: str) -> DataFrame:
    """Load logs of all schema versions into one typed table, overwriting any previous output."""
    validate_output_path(spark, output_path, log_path)
    return write_table(
        logs.harmonise(read_pages(spark, log_path, is_log())), output_path
    )


def quarantine_logs(spark: SparkSession, log_path: str, output_path: str) -> DataFrame:
    """Write valid records to `verdict=accepted` and invalid ones to `verdict=quarantined`; return the latter.

    Both partitions are written in a single commit, so every record ends up in exactly one of them.
    """
    validate_output_path(spark, output_path, log_path)
    validated_df = logs.validate(read_pages(spark, log_path, is_log())).withColumn(
        "verdict", F.expr("if(reason IS NULL, 'accepted', 'quarantined')")
    )
    quarantined_df = write_table(validated_df, output_path, ["verdict"]).filter(
        "verdict = 'quarantined'"
    )
    log_value_counts(quarantined_df, "reason", "quarantined records")
    return quarantined_df.select("file_path", "record_no", "reason", "raw_line")


def upload_objects(objects_df: DataFrame, store_path: str) -> DataFrame:
    """Upload with `put_objects` and return the successful rows. Each failure is logged with its `source_path`."""
    results_df = put_objects(objects_df, store_path)
    failures_df = results_df.filter("error IS NOT NULL")
    log_rows(
        failures_df, F.format_string("upload of %s failed: %s", "source_path", "error")
    )
    return results_df.filter("error IS NULL")


def upload_logs(
    spark: SparkSession,
    log_path: str,
    store_path: str,
    key_prefix: str = KEY_PREFIX,
    keep_folders: int = 0,
) -> DataFrame:
    """Upload the latest log for each file name unchanged. Failures are logged and do not abort the job.

    The name includes the last `keep_folders` parent folders. Use 1 for recorded logs, since
    runs that start in the same second differ only by their folder.
    """
    files_df = logs.get_latest_files(
        open_files(spark, log_path, is_log()), keep_folders
    )
    objects_df = files_df.select(
        F.concat(F.lit(key_prefix), "file_name").alias("object_key"),
        F.col("file_path").alias("source_path"),
        F.col("copies").alias("uploads"),
        content_column(files_df).alias("content"),
    )
    return upload_objects(objects_df, store_path).select(
        "object_key", "source_path", "size_bytes", "sha256", "uploads"
    )
