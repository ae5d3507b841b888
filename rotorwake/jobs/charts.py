"""Jobs that process folders of window CSV files. `folders` accepts paths, globs or file tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwake.functions.file_names import is_window_file
from rotorwake.jobs.reporting import log_rows
from rotorwake.operators import series
from rotorwake.operators.csv_records import to_pages
from rotorwake.operators.plotting import render_line_charts
from rotorwake.schemas import DEFAULT_LABELS, MetricLabel
from rotorwake.sinks.named_files import put_objects
from rotorwake.sinks.tables import write_table
from rotorwake.sources.files import list_files, read_pages
from rotorwake.sources.tables import read_labels
from rotorwake.storage import has_files, materialise_with_metrics, validate_output_path

log = logging.getLogger(__name__)

_ERROR_MESSAGE_SQL = """CASE status
    WHEN 'no_data_files' THEN concat(folder, ' has no data files')
    WHEN 'no_start_time' THEN concat(folder, ' has no start_time; its columns are: ', array_join(columns, ', '))
    ELSE concat(folder, ' lacks ', array_join(absent, ', '), '; its other metrics are charted')
END"""
# The folder name suffix makes charts easy to find; the hash prevents collisions between folders with the same suffix.
_CHART_PATH_SQL = r"concat(regexp_extract(folder, r'[\w-]{0,80}\z', 0), '_', md5(folder), '/', url_encode(metric), '.svg')"


def _load_labels(spark: SparkSession, labels_path: str | None) -> Sequence[MetricLabel]:
    return read_labels(spark, labels_path) if labels_path else DEFAULT_LABELS


def check_folders(
    spark: SparkSession, path: str, labels_path: str | None = None
) -> DataFrame:
    """Report whether each folder under `path` can be charted, with its data files, columns and missing metrics."""
    return series.format_folder_report(
        series.validate_folders(
            read_pages(spark, path), _load_labels(spark, labels_path)
        )
    )


def _load_validated_series(
    spark: SparkSession, folders: Sequence[str], labels_path: str | None
) -> DataFrame:
    non_empty_folders = [folder for folder in folders if has_files(spark, folder)]
    for folder in sorted(set(folders) - set(non_empty_folders)):
        log.error("%s has no data files", folder)
    pages_df = read_pages(spark, non_empty_folders, is_window_file())
    labels = _load_labels(spark, labels_path)
    # List non-data files without reading them, so that folders with no data files are still reported.
    other_files_df = to_pages(
        list_files(spark, non_empty_folders, ~is_window_file()).selectExpr(
            "file_path", "'' AS body"
        )
    )
    validation_df = series.validate_folders(
        pages_df.unionByName(other_files_df, allowMissingColumns=True), labels
    )
    validation_df, counts = materialise_with_metrics(
        validation_df, folders=F.count("*"), data_files=F.sum("data_files")
    )
    log.info(
        "found %d data files in %d folders",
        counts["data_files"] or 0,
        counts["folders"],
    )
    log_rows(
        validation_df.filter("status <> 'ok' OR size(absent) > 0"),
        F.expr(_ERROR_MESSAGE_SQL),
        F.expr("status <> 'ok'"),
    )
    return series.build_metric_series(pages_df, labels, validation_df)


def chart_series(
    spark: SparkSession, folders: Sequence[str], labels_path: str | None = None
) -> DataFrame:
    """Build a labelled, time-ordered series for each folder and metric, dropping duplicate windows.

    Folders that cannot be charted or are missing a metric are logged, and the rest are still processed.
    Without `labels_path`, the five default averages are charted.
    """
    return _load_validated_series(spark, folders, labels_path).orderBy(
        "folder", "metric", "start_time"
    )


def chart_segments(
    spark: SparkSession, folders: Sequence[str], labels_path: str | None = None
) -> DataFrame:
    """Summarise the contiguous segments of each series from `chart_series`, split at windows with no average."""
    return series.summarise_line_segments(
        _load_validated_series(spark, folders, labels_path)
    )


def draw_charts(
    spark: SparkSession,
    folders: Sequence[str],
    output_path: str,
    labels_path: str | None = None,
) -> DataFrame:
    """Render each series from `chart_series` as an SVG file under `output_path` and return the chart metadata."""
    charts_df = render_line_charts(_load_validated_series(spark, folders, labels_path))
    results_df = put_objects(
        charts_df.withColumn("object_key", F.expr(_CHART_PATH_SQL)),
        output_path,
        content="svg",
    )
    log_rows(
        results_df.filter("error IS NOT NULL"),
        F.format_string("%s was not written: %s", "object_key", "error"),
    )
    return results_df.filter("error IS NULL").selectExpr(
        *charts_df.drop("svg").columns, "object_key AS chart_path"
    )


def compact_windows(
    spark: SparkSession, folders: Sequence[str], output_path: str
) -> DataFrame:
    """Compact all window data files into one typed, deduplicated table. The source files are not modified."""
    validate_output_path(spark, output_path, *folders)
    return write_table(
        series.compact_windows(read_pages(spark, folders, is_window_file())),
        output_path,
    )
