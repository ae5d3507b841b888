"""Readers for typed Parquet tables: the archive, sensor polls and chart labels."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rotorwake.schemas import LABEL_SCHEMA, POLL_SCHEMA, SAMPLE_SCHEMA, MetricLabel
from rotorwake.storage import exists, is_small

MAX_LABELS = 1_000


def read_table(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read the Parquet table at `path` with the given schema."""
    return spark.read.schema(schema).parquet(path)


def read_table_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the table at `path`, or return an empty DataFrame if the path does not exist."""
    return (
        read_table(spark, path, schema)
        if exists(spark, path)
        else literal_table(spark, [], schema)
    )


def read_table_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from `path` and its subdirectories.

    `maxFileAge` is raised because by default Spark ignores files more than a week older than the
    newest one, which often excludes copied files.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def read_table_tree(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Recursively read the Parquet files under `path`. This is the batch equivalent of `read_table_stream`."""
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def may_underuse_cores(spark: SparkSession, path: str, row_group_bytes: int) -> bool:
    """Return whether a table may have fewer row groups, and therefore fewer tasks, than there are cores.

    Such a table is worth repartitioning first if its rows are expensive to parse. A larger one is not.
    """
    return is_small(
        spark, path, spark.sparkContext.defaultParallelism * row_group_bytes
    )


def repartition_to_cores(rows: DataFrame, *partition_cols: Column | str) -> DataFrame:
    """Repartition `rows` into one partition per core."""
    return rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, *partition_cols
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the typed log rows of all flights. The result may contain duplicates."""
    return read_table(spark, path, SAMPLE_SCHEMA)


def read_polls(spark: SparkSession, path: str) -> DataFrame:
    """Read the sensor values polled on each iteration of a recording loop."""
    return read_table(spark, path, POLL_SCHEMA)


def read_labels(spark: SparkSession, path: str) -> list[MetricLabel]:
    """Read the labels of the metrics to chart. Their count is limited because they become part of the query plan."""
    rows = read_table(spark, path, LABEL_SCHEMA).take(MAX_LABELS + 1)
    if len(rows) > MAX_LABELS:
        raise ValueError(f"{path} lists more than {MAX_LABELS} metrics")
    return sorted(MetricLabel(*row) for row in rows)


def literal_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a small, possibly empty DataFrame from `rows` that can be read without a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def require_columns(rows: DataFrame, columns: Sequence[str]) -> None:
    """Raise a `ValueError` listing the available columns if any of `columns` is missing."""
    missing_columns = [name for name in columns if name not in rows.columns]
    if missing_columns:
        raise ValueError(
            f"required columns {missing_columns} are absent; present are {rows.columns}"
        )
