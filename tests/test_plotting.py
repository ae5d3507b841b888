"""Tests for charts rendered from directories of window aggregates. All files are synthetic."""

import math
from itertools import groupby
from xml.etree import ElementTree

from rotorwake.jobs.charts import draw_charts
from rotorwake.operators.plotting import PLOT_HEIGHT, PLOT_WIDTH
from rotorwake.schemas import LABEL_SCHEMA
from tests.building import BASE_EPOCH_S, epoch_to_datetime, save, write_files


def make_window_csv(heights):
    records = (
        f"{epoch_to_datetime(BASE_EPOCH_S + 10 * index).isoformat()},{height},\n"
        for index, height in enumerate(heights)
    )
    return "start_time,avg_height,avg_yaw\n" + "".join(records)


def render_charts(spark, tmp_path, heights, labels_path=None):
    folder = write_files(tmp_path / "windows", {"part-0.csv": make_window_csv(heights)})
    charts = draw_charts(spark, [folder], f"{tmp_path}/charts", labels_path).collect()
    return {
        chart.metric: ElementTree.parse(tmp_path / "charts" / chart.chart_path)
        for chart in charts
    }


def parse_polylines(chart):
    lines = (line.get("points").split() for line in chart.iterfind(".//{*}polyline"))
    return [[tuple(map(int, point.split(","))) for point in line] for line in lines]


def parse_points(chart):
    (line,) = parse_polylines(chart) or [[]]
    return line


def summarise_pixel_columns(points):
    """Return (x, first y, min y, max y, last y) per pixel column, which determines how the line renders."""
    columns = {
        x: [y for _, y in group]
        for x, group in groupby(points, key=lambda point: point[0])
    }
    return [
        (x, y_values[0], min(y_values), max(y_values), y_values[-1])
        for x, y_values in columns.items()
    ]


def test_downsampling_long_series_preserves_rendered_line(spark, tmp_path):
    heights = [
        round(40 + 30 * math.sin(index / 700) + index * 7 % 5, 1)
        for index in range(20_000)
    ]
    heights[12_345], heights[77] = 128.0, 0.0
    rendered_points = parse_points(
        render_charts(spark, tmp_path, heights)["avg_height"]
    )
    all_points = [
        (
            round(index / (len(heights) - 1) * PLOT_WIDTH),
            round((1 - height / 128) * PLOT_HEIGHT),
        )
        for index, height in enumerate(heights)
    ]
    assert len(rendered_points) <= 4 * (PLOT_WIDTH + 1)
    assert summarise_pixel_columns(rendered_points) == summarise_pixel_columns(
        all_points
    )


def test_missing_window_average_leaves_a_gap(spark, tmp_path):
    lines = parse_polylines(
        render_charts(spark, tmp_path, [0, 4, "", "", 2])["avg_height"]
    )
    assert lines == [
        [(0, PLOT_HEIGHT), (PLOT_WIDTH // 4, 0)],
        [(PLOT_WIDTH, PLOT_HEIGHT // 2)],
    ]


def test_single_value_is_centred_and_all_null_metric_renders_empty_chart(
    spark, tmp_path
):
    charts = render_charts(spark, tmp_path, ["", 5.0, "ERR"])
    assert {metric: parse_points(chart) for metric, chart in charts.items()} == {
        "avg_height": [(PLOT_WIDTH // 2, PLOT_HEIGHT // 2)],
        "avg_yaw": [],
    }


def test_extreme_timestamps_are_rendered(spark, tmp_path):
    body = (
        "start_time,avg_yaw\n0001-01-01T00:00:00+14:00,1\n9999-12-31T23:59:59-12:00,2\n"
    )
    folder = write_files(tmp_path / "windows", {"part-0.csv": body})
    chart = draw_charts(spark, [folder], f"{tmp_path}/out").select("chart_path").first()
    assert parse_points(ElementTree.parse(tmp_path / "out" / chart.chart_path)) == [
        (0, PLOT_HEIGHT),
        (PLOT_WIDTH, 0),
    ]


def test_labels_are_rendered_verbatim(spark, tmp_path):
    label = {
        "metric": "avg_height",
        "axis_label": "Höhe <cm>",
        "chart_title": "{rig} & fleet",
    }
    charts = render_charts(
        spark,
        tmp_path,
        [1, 3],
        save([label], LABEL_SCHEMA, tmp_path / "labels.parquet"),
    )
    texts = {text.text for text in charts["avg_height"].iterfind("{*}text")}
    assert {
        "Höhe <cm>",
        "{rig} & fleet",
        "1",
        "2",
        "3",
        "2024-10-27 03:33:20",
        "2024-10-27 03:33:30",
    } <= texts
