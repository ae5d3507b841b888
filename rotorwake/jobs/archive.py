"""Jobs that maintain, clean and export the typed archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwake.functions.file_names import flight_id, is_log
from rotorwake.operators import quality
from rotorwake.operators.logs import get_latest_samples
from rotorwake.operators.samples import deduplicate_full_samples
from rotorwake.operators.skew import join_lookup
from rotorwake.schemas import SAMPLE_SCHEMA
from rotorwake.sinks.incremental import KeyedTable
from rotorwake.sinks.tables import write_table, write_text
from rotorwake.sources.files import read_pages
from rotorwake.sources.tables import read_archive
from rotorwake.storage import materialise, validate_output_path

_SAMPLE_KEY = ("flight_id", "elapsed_s")


def get_archive_table(spark: SparkSession, table_path: str) -> KeyedTable:
    """Return the target table of `merge_logs`. Each row records which merge wrote it and whether it was an update."""
    return KeyedTable(
        spark,
        table_path,
        f"{SAMPLE_SCHEMA}, merge_no BIGINT, matched BOOLEAN",
        _SAMPLE_KEY,
    )


def merge_logs(
    spark: SparkSession, archive_path: str, log_path: str, table_path: str
) -> DataFrame:
    """Upsert CSV logs into a stored copy of the archive and return it with each row's `outcome`.

    The first run creates the copy. A merge writes only the incoming rows, which become visible once
    all are written, so an interrupted merge is safe to retry.
    """
    table = get_archive_table(spark, table_path)
    if table.next_batch_id() == 0:
        samples_df = deduplicate_full_samples(read_archive(spark, archive_path))
        table.start_with(
            samples_df.selectExpr("*", "0L AS merge_no", "false AS matched")
        )

    merge_no = table.next_batch_id()
    pages_df = read_pages(spark, log_path, is_log())
    # Filter the archive to the incoming flights so that only their rows are shuffled for the join.
    flight_ids_df = pages_df.select(flight_id().alias("flight_id")).distinct()
    existing_keys_df = join_lookup(
        table.read(), flight_ids_df, ["flight_id"], "left_semi"
    ).selectExpr(*_SAMPLE_KEY, "true AS matched")
    incoming_df = get_latest_samples(pages_df).join(
        existing_keys_df.hint("merge"), list(_SAMPLE_KEY), "left"
    )
    table.upsert(
        incoming_df.fillna({"matched": False}).withColumn(
            "merge_no", F.lit(merge_no).cast("long")
        ),
        merge_no,
    )

    outcome_sql = f"CASE WHEN merge_no < {merge_no} THEN 'kept' WHEN matched THEN 'matched' ELSE 'inserted' END"
    return (
        table.read()
        .withColumn("outcome", F.expr(outcome_sql))
        .drop("merge_no", "matched")
    )


def mask_archive(spark: SparkSession, archive_path: str, output_path: str) -> DataFrame:
    """Write a cleaned archive with sentinels and unknown colours replaced by null."""
    validate_output_path(spark, output_path, archive_path)
    return write_table(
        quality.mask_sentinels(read_archive(spark, archive_path)), output_path
    )


def export_archive(
    spark: SparkSession,
    archive_path: str,
    output_path: str,
    every_n: int = 1,
    keep_rows: bool = False,
) -> DataFrame:
    """Export every Nth sample of each flight as JSON Lines and return the lines with their samples.

    Set `keep_rows` to materialise the result and avoid recomputing it if it will be read afterwards.
    """
    validate_output_path(spark, output_path, archive_path)
    lines_df = quality.sample_json_lines(read_archive(spark, archive_path), every_n)
    if keep_rows:
        lines_df = materialise(lines_df)
    write_text(lines_df.select("json_line"), output_path)
    return lines_df
