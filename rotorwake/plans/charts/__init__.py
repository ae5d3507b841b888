"""Queries over the output folders of window jobs."""

from pyspark.sql import DataFrame, SparkSession

from rotorwake.jobs.charts import (
    chart_segments,
    chart_series,
    check_folders,
    compact_windows,
    draw_charts,
)
from rotorwake.operators import series
from rotorwake.plans.data_folder import (
    LABELS,
    WINDOW_FILES,
    labels,
    table_path,
    window_pages,
)
from rotorwake.storage import create_scratch_dir


def window_metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one labelled time series per folder and metric, with duplicate windows removed."""
    return chart_series(
        spark, [table_path(data_dir, WINDOW_FILES)], table_path(data_dir, LABELS)
    )


def chart_line_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chart's contiguous line segments, split at windows that have no average."""
    return chart_segments(
        spark, [table_path(data_dir, WINDOW_FILES)], table_path(data_dir, LABELS)
    )


def draw_metric_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render an SVG line chart per folder and metric, and report its time and value ranges."""
    folders = [table_path(data_dir, WINDOW_FILES)]
    labels_path = table_path(data_dir, LABELS)
    return draw_charts(spark, folders, create_scratch_dir(spark, "charts"), labels_path)


def window_folder_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each folder can be charted, reporting its data files, columns and missing metrics."""
    return check_folders(
        spark, table_path(data_dir, WINDOW_FILES), table_path(data_dir, LABELS)
    )


def window_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source data files for each folder's charts, with their record counts."""
    return series.list_data_files(window_pages(spark, data_dir))


def compact_window_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each folder's windows into one deduplicated, typed table, flagging conflicting duplicates."""
    return compact_windows(
        spark,
        [table_path(data_dir, WINDOW_FILES)],
        create_scratch_dir(spark, "windows"),
    )


def window_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each folder's window series."""
    return series.find_coverage_gaps(window_pages(spark, data_dir))


def series_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series to at most four points per hour, preserving extrema and endpoints."""
    return series.downsample(window_pages(spark, data_dir), labels(spark, data_dir))
