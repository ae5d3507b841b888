"""Validate and compact folders of window CSV files, and build chart series from them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotorwake.functions import file_names
from rotorwake.functions.evaluation import eval_once
from rotorwake.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    parse_timestamp,
    period_index,
)
from rotorwake.operators.csv_records import (
    identity_bindings,
    header_names,
    is_first_page,
    to_records,
)
from rotorwake.operators.skew import join_lookup
from rotorwake.operators.timeline import Timeline, run_no, running_step_sum
from rotorwake.schemas import AVERAGE_COLUMNS, WINDOW_S, MetricLabel
from rotorwake.storage import materialise

_WINDOW_MICROS = WINDOW_S * MICROS_PER_SECOND


def _filter_data_pages(pages: DataFrame) -> DataFrame:
    return pages.filter(file_names.is_window_file()).withColumns(
        {"folder": file_names.folder_name(), "file_name": file_names.file_name()}
    )


def _parse_window_records(
    pages: DataFrame, numeric_bindings: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Parse records from the data files, dropping those without a valid `start_time`."""
    records = to_records(
        _filter_data_pages(pages),
        {"start_text": ("start_time",), "end_text": ("end_time",)},
        numeric_bindings,
    )
    return records.withColumn(
        "start_time", eval_once(parse_timestamp("start_text"))
    ).filter("start_time IS NOT NULL")


def list_data_files(pages: DataFrame) -> DataFrame:
    """List the source data files for each folder's chart, with their record counts."""
    return (
        _filter_data_pages(pages)
        .groupBy("folder", "file_name")
        .agg(F.sum(F.size("lines")).alias("record_count"))
    )


def validate_folders(pages: DataFrame, labels: Sequence[MetricLabel]) -> DataFrame:
    """Return each folder's file and record counts, arrays of its `columns` and `absent` metrics, and a `status`."""
    is_data_file = file_names.is_window_file()
    is_file_start = is_first_page()
    record_count = F.size("lines")
    # Only distinct headers are collected, so the set stays small regardless of the number of files.
    folders = pages.groupBy(file_names.folder_name().alias("folder")).agg(
        F.count_if(is_file_start).alias("file_count"),
        F.count_if(is_file_start & is_data_file).alias("data_files"),
        F.count_if(is_file_start & is_data_file & (record_count == 0)).alias(
            "empty_files"
        ),
        F.sum(F.when(is_data_file, record_count).otherwise(0)).alias("record_count"),
        F.collect_set(
            F.when(is_data_file & F.isnotnull("header_line"), header_names())
        ).alias("headers"),
    )
    expected_metrics = F.lit(sorted(label.metric for label in labels)).cast(
        "array<string>"
    )
    status = (
        F.when(F.col("data_files") == 0, "no_data_files")
        .when(~F.array_contains("columns", "start_time"), "no_start_time")
        .otherwise("ok")
    )
    return (
        folders.withColumn(
            "columns",
            F.expr("sort_array(array_remove(array_distinct(flatten(headers)), ''))"),
        )
        .withColumns(
            {"absent": F.array_except(expected_metrics, "columns"), "status": status}
        )
        .drop("headers")
    )


def format_folder_report(validation_df: DataFrame) -> DataFrame:
    """Format the output of `validate_folders`, converting arrays to comma-separated strings."""
    return validation_df.selectExpr(
        "folder",
        "file_count",
        "data_files",
        "empty_files",
        "record_count",
        "array_join(columns, ',') AS columns_present",
        "array_join(absent, ',') AS absent_metrics",
        "status",
    )


def _deduplicate_windows(pages: DataFrame, labels: Sequence[MetricLabel]) -> DataFrame:
    """Keep the first record per folder and window, with its metrics as a `values` array in label order."""
    bindings = {f"metric_{i}": (label.metric,) for i, label in enumerate(labels)}
    dedup_window = Window.partitionBy("start_time", "folder").orderBy(
        "file_name", "record_no"
    )
    # Spark also applies the row number limit before the shuffle, so heavily duplicated windows do not cause skew.
    return (
        _parse_window_records(pages, bindings)
        .withColumn("copy_no", F.row_number().over(dedup_window))
        .filter("copy_no = 1")
        .select(
            "folder",
            "start_time",
            F.array(*bindings).cast("array<double>").alias("values"),
        )
    )


def _unpivot_metrics(windows: DataFrame, labels: Sequence[MetricLabel]) -> DataFrame:
    """Unpivot to one row per window and metric, with its labels and `metric_value`."""
    label_arrays = {
        field: F.lit([getattr(label, field) for label in labels])
        for field in MetricLabel._fields
    }
    points = windows.select("*", F.posexplode("values").alias("place", "metric_value"))
    return points.withColumns(
        {
            field: F.get(array.cast("array<string>"), "place")
            for field, array in label_arrays.items()
        }
    )


def build_metric_series(
    pages: DataFrame, labels: Sequence[MetricLabel], validation_df: DataFrame
) -> DataFrame:
    """Build one labelled series per folder and metric, excluding those that `validation_df` reports as absent."""
    missing_metrics = validation_df.filter("status = 'ok' AND size(absent) > 0").select(
        "folder", "absent"
    )
    return (
        _unpivot_metrics(
            join_lookup(
                _deduplicate_windows(pages, labels), missing_metrics, ["folder"], "left"
            ),
            labels,
        )
        .filter("absent IS NULL OR NOT array_contains(absent, metric)")
        .select("folder", *MetricLabel._fields, "start_time", "metric_value")
    )


def with_segment_no(series: DataFrame) -> DataFrame:
    """Add a 1-based `segment_no` identifying each continuous line segment in the output of `build_metric_series`.

    A window with a null value ends the segment and takes the next segment's number. Time gaps do not end a segment.
    The input is scanned more than once.
    """
    keyed_series = series.withColumn(
        "line", F.expr("concat(length(folder), ':', folder, metric)")
    )
    timeline = Timeline.of(
        keyed_series,
        "line",
        ("start_time",),
        period_index("start_time", SECONDS_PER_DAY),
    )
    segment_count = running_step_sum(
        F.expr("int(point.drawn AND before.drawn IS NOT TRUE)")
    )
    points = timeline.scan(
        point=F.struct(F.isnotnull("metric_value").alias("drawn")), opened=segment_count
    )
    return points.selectExpr(
        *series.columns, "opened + int(metric_value IS NULL) AS segment_no"
    )


def summarise_line_segments(series: DataFrame) -> DataFrame:
    """Return the time range, point count and preceding null count of each segment in `build_metric_series` output."""
    return (
        with_segment_no(
            materialise(series.select("folder", "metric", "start_time", "metric_value"))
        )
        .groupBy("folder", "metric", "segment_no")
        .agg(
            F.expr(
                "min(start_time) FILTER (WHERE metric_value IS NOT NULL) AS first_time"
            ),
            F.expr("max(start_time) AS last_time"),
            F.expr("count(metric_value) AS points"),
            F.expr("count_if(metric_value IS NULL) AS breaks_before"),
        )
        .filter("points > 0")
    )


def downsample(
    pages: DataFrame, labels: Sequence[MetricLabel], period_s: int = 3_600
) -> DataFrame:
    """Downsample each series to the first, last, lowest and highest point of every period.

    A line through these four points renders the same as one through all points when a period is one pixel
    wide (Jugel et al., "M4: A Visualization-Oriented Time Series Data Aggregation", 2014).
    """
    sort_keys = {
        "first": "struct(start_time)",
        "last": "struct(-unix_micros(start_time))",
        "lowest": "struct(metric_value, start_time)",
        "highest": "struct(-metric_value, start_time)",
    }
    return (
        _unpivot_metrics(_deduplicate_windows(pages, labels), labels)
        .filter("metric_value IS NOT NULL")
        .groupBy("folder", "metric", period_index("start_time", period_s))
        .agg(
            *(
                F.expr(f"min_by(struct(start_time, metric_value), {key}) AS {name}")
                for name, key in sort_keys.items()
            )
        )
        .select(
            "folder",
            "metric",
            *sort_keys,
            F.inline(F.array_distinct(F.array(*sort_keys))),
        )
        .selectExpr(
            "folder",
            "metric",
            "start_time",
            "metric_value",
            *(f"start_time = {name}.start_time AS is_{name}" for name in sort_keys),
        )
    )


def compact_windows(pages: DataFrame) -> DataFrame:
    """Keep the first record written per folder and window, counting its `copies` and flagging conflicting values."""
    averages = F.struct(*AVERAGE_COLUMNS)
    return (
        _parse_window_records(pages, identity_bindings(AVERAGE_COLUMNS))
        .groupBy("start_time", "folder")
        .agg(
            F.min_by(
                F.struct("end_text", *AVERAGE_COLUMNS, "file_path"),
                F.struct("file_name", "record_no"),
            ).alias("first"),
            F.count("*").alias("copies"),
            (F.min(averages) != F.max(averages)).alias("conflicting"),
        )
        .select(
            "folder",
            "start_time",
            parse_timestamp("first.end_text").alias("end_time"),
            *(f"first.{name}" for name in AVERAGE_COLUMNS),
            F.col("first.file_path").alias("source_path"),
            "copies",
            "conflicting",
        )
    )


def find_coverage_gaps(pages: DataFrame) -> DataFrame:
    """Find gaps between each folder's stored windows, with the number of consecutive windows before each gap."""
    start_times = materialise(
        _parse_window_records(pages, {}).select(
            "folder", F.unix_micros("start_time").alias("micros")
        )
    )
    timeline = Timeline.of(
        start_times,
        "folder",
        ("micros",),
        F.expr(f"micros DIV {SECONDS_PER_DAY * MICROS_PER_SECOND}"),
    )
    is_gap = F.expr(f"point.micros - before.micros > {_WINDOW_MICROS}")
    # Excluding the current row assigns the first window after a gap to the preceding run. That run loses its
    # own first window in the same way, so each group has the same size as its run and ends with the gap.
    windows = timeline.without_copies().scan(
        point=F.struct("micros"), run=run_no(is_gap, with_current=False)
    )
    return (
        windows.groupBy("folder", "run")
        .agg(
            F.max("before.micros").alias("earlier"),
            F.max("micros").alias("later"),
            F.count("*").alias("windows"),
        )
        .filter(f"later - earlier > {_WINDOW_MICROS}")
        .selectExpr(
            "folder",
            f"timestamp_micros(earlier + {_WINDOW_MICROS}) AS gap_start",
            "timestamp_micros(later) AS gap_end",
            f"(later - earlier - 1) DIV {_WINDOW_MICROS} AS missing_windows",
            "windows AS windows_before",
        )
    )
