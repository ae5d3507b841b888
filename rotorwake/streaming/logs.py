"""Streaming ingestion and running summaries of flight logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwake.functions import file_names
from rotorwake.functions.times import format_iso_timestamp
from rotorwake.operators.logs import harmonise, get_latest_files
from rotorwake.operators.skew import join_lookup
from rotorwake.operators.summaries import STATISTICS_SCHEMA, summarise_with_counts
from rotorwake.schemas import FILE_SCHEMA, SAMPLE_SCHEMA
from rotorwake.sinks.incremental import AppendTable, KeyedTable
from rotorwake.sources.files import (
    is_file_table,
    list_files,
    files_to_pages,
    probe_files,
    with_sizes,
)
from rotorwake.sources.tables import literal_table, read_table_stream
from rotorwake.streaming.running import (
    Queries,
    start_foreach_batch,
    create_trigger_stream,
)


def _get_loaded_records_table(spark: SparkSession, output_path: str) -> AppendTable:
    return AppendTable(
        spark,
        f"{output_path}/records",
        f"load_no BIGINT, record_no BIGINT, {SAMPLE_SCHEMA}",
    )


def _get_loaded_files_table(spark: SparkSession, output_path: str) -> KeyedTable:
    schema = """
        flight_id STRING, source_path STRING, modified_at TIMESTAMP, size_bytes BIGINT, load_no BIGINT, loaded_at STRING
    """
    return KeyedTable(spark, f"{output_path}/flights", schema, ("flight_id",))


def start_log_ingest(
    spark: SparkSession,
    log_path: str,
    output_path: str,
    checkpoint_path: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> Queries:
    """Incrementally load logs into one typed table. A newer version of a log supersedes the older one.

    `flights` maps each flight to the load containing its records and is written after them. Readers
    therefore switch between versions atomically, and existing records are never rewritten.

    Loggers append to files in place, which Spark's file source does not detect. For a directory, each
    trigger therefore lists the files and compares paths, modification times and sizes with those already
    loaded. A file table is read as a stream, at most `files_per_batch` Parquet files per batch.
    """
    records, flights = _get_loaded_records_table(
        spark, output_path
    ), _get_loaded_files_table(spark, output_path)

    def find_changed_logs(files: DataFrame, load_no: int) -> DataFrame:
        logs = files.filter(file_names.is_log()).withColumn(
            "flight_id", file_names.flight_id()
        )
        loaded = flights.look_up(logs, before=load_no).selectExpr(
            "flight_id",
            "(modified_at, source_path AS file_path) AS loaded",
            "size_bytes AS loaded_bytes",
        )
        is_newer = F.expr("loaded IS NULL OR (modified_at, file_path) > loaded")
        is_resized = F.expr(
            "(modified_at, file_path) = loaded AND size_bytes <> loaded_bytes"
        )
        changed = (
            join_lookup(logs, loaded, ["flight_id"], "left")
            .filter(is_newer | is_resized)
            .select(*logs.columns)
        )
        return get_latest_files(probe_files(changed).filter("size_bytes IS NOT NULL"))

    def load_logs(logs: DataFrame, load_no: int) -> None:
        load_no_col = F.lit(load_no).cast("long")
        records.append(
            harmonise(files_to_pages(logs)).withColumn("load_no", load_no_col), load_no
        )
        audit_cols = {
            "source_path": F.col("file_path"),
            "load_no": load_no_col,
            "loaded_at": format_iso_timestamp(),
        }
        flights.upsert(logs.withColumns(audit_cols), load_no)

    def load_from_file_table(batch: DataFrame, batch_id: int) -> None:
        load_logs(find_changed_logs(with_sizes(batch), batch_id), batch_id)

    def load_from_directory(*_: object) -> None:
        nonlocal next_load_no
        logs = find_changed_logs(
            list_files(spark, log_path, file_names.is_log()), next_load_no
        )
        if not logs.isEmpty():
            load_logs(logs, next_load_no)
            next_load_no += 1

    if not is_file_table(log_path):
        next_load_no = flights.next_batch_id()
        return [
            start_foreach_batch(
                create_trigger_stream(spark),
                load_from_directory,
                checkpoint_path,
                every,
            )
        ]
    file_stream = read_table_stream(spark, log_path, FILE_SCHEMA, files_per_batch)
    return [
        start_foreach_batch(file_stream, load_from_file_table, checkpoint_path, every)
    ]


def read_ingested_records(spark: SparkSession, output_path: str) -> DataFrame:
    """Return the records from each flight's latest log. AQE handles join skew caused by long flights."""
    latest_loads = (
        _get_loaded_files_table(spark, output_path)
        .read()
        .select("flight_id", "load_no")
    )
    records = _get_loaded_records_table(spark, output_path).read()
    return records.join(latest_loads, ["flight_id", "load_no"], "left_semi").drop(
        "load_no"
    )


def read_ingested_flights(spark: SparkSession, output_path: str) -> DataFrame:
    """Return each flight's source file, record count, duration and average speed."""
    flight_stats = (
        _get_loaded_records_table(spark, output_path)
        .read()
        .groupBy("flight_id", "load_no")
        .agg(
            F.count("*").alias("record_count"),
            F.max("elapsed_s").alias("max_elapsed_s"),
            F.avg("speed_cms").alias("avg_speed_cms"),
        )
    )
    flights = (
        _get_loaded_files_table(spark, output_path)
        .read()
        .drop("size_bytes", "loaded_at")
    )
    return (
        flights.join(flight_stats, ["flight_id", "load_no"], "left")
        .drop("load_no")
        .fillna({"record_count": 0})
    )


def _get_summaries_table(spark: SparkSession, output_path: str) -> AppendTable:
    return AppendTable(
        spark, output_path, f"rows_seen BIGINT, rows_used BIGINT, {STATISTICS_SCHEMA}"
    )


def start_running_summary(
    spark: SparkSession,
    archive_path: str,
    output_path: str,
    checkpoint_path: str,
    every: str | None = None,
) -> Queries:
    """Write cumulative height, speed and yaw statistics after each batch of log rows."""
    summary = summarise_with_counts(
        read_table_stream(spark, archive_path, SAMPLE_SCHEMA)
    )
    return [
        start_foreach_batch(
            summary,
            _get_summaries_table(spark, output_path).append,
            checkpoint_path,
            every,
            "complete",
        )
    ]


def read_running_summary(spark: SparkSession, output_path: str) -> DataFrame:
    """Return the latest summary, or the summary of an empty input if none has been written."""
    summaries = _get_summaries_table(spark, output_path)
    if batch_ids := summaries.batch_ids():
        return summaries.read(batch_ids[-1:])
    return summarise_with_counts(literal_table(spark, [], SAMPLE_SCHEMA))
