"""Batch writers for Parquet, CSV and text. Each writer overwrites its own previous output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from rotorwake.schemas import WINDOW_COLUMNS, WINDOW_SCHEMA
from rotorwake.sources.tables import read_table, require_columns
from rotorwake.storage import exists, is_complete, list_names

_WINDOW_CSV_OPTIONS = {"header": "true", "timeZone": "UTC"}


def _safe_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer. Raise `FileExistsError` if `path` is non-empty and not Spark output."""
    spark = rows.sparkSession
    is_spark_output = is_complete(spark, path) or exists(spark, f"{path}/_temporary")
    if not is_spark_output and list_names(spark, path):
        raise FileExistsError(
            f"{path} is not the output of an earlier run and will not be replaced"
        )
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "static")


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and return the stored rows."""
    _safe_overwrite_writer(rows, path).partitionBy(*partition_by).parquet(path)
    return read_table(rows.sparkSession, path, rows.schema).select(*rows.columns)


def write_text(lines: DataFrame, path: str) -> None:
    """Write a single string column as UTF-8 text files."""
    _safe_overwrite_writer(lines, path).text(path)


def write_window_csv(
    windows: DataFrame, path: str, single_file: bool = False
) -> DataFrame:
    """Write windows as CSV files with a header, in time order by file name, and return the stored rows.

    With `single_file`, one task writes a single file for spreadsheets and plotting tools. This is safe
    because a year has only about three million windows, regardless of event volume.
    """
    require_columns(windows, WINDOW_COLUMNS)
    if single_file:
        sorted_windows = windows.repartition(1).sortWithinPartitions("start_time")
    else:
        sorted_windows = windows.orderBy("start_time")
    _safe_overwrite_writer(sorted_windows, path).options(**_WINDOW_CSV_OPTIONS).csv(
        path
    )
    return read_window_csv(
        windows.sparkSession, path, windows.schema.toNullable().toDDL()
    )


def read_window_csv(
    spark: SparkSession, path: str, schema: str = WINDOW_SCHEMA
) -> DataFrame:
    """Read a folder written by `write_window_csv`. Use `operators.series` for folders of unknown origin."""
    return spark.read.schema(schema).options(**_WINDOW_CSV_OPTIONS).csv(path)


def preview(rows: DataFrame, count: int = 20, order_by: Sequence[str] = ()) -> None:
    """Print the first `count` rows without truncation."""
    (rows.orderBy(*order_by) if order_by else rows).show(count, truncate=False)
