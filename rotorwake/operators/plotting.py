"""Render metric series as SVG line charts, one per folder and metric.

Spark downsamples each series to at most four points per pixel column (M4 aggregation), which renders
the same line as the full series. Only those points are sent to the task that generates the SVG.
A window without a value leaves a gap in the line, and an isolated point is drawn as a marker.
"""

from xml.sax.saxutils import escape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwake.operators.series import with_segment_no
from rotorwake.operators.skew import join_lookup
from rotorwake.storage import materialise

PLOT_WIDTH = 860
PLOT_HEIGHT = 400
TIME_AXIS_LABEL = "Window start (UTC)"

_CHART_KEYS = ["folder", "metric"]
_GRID_STEPS = 4
_SVG_TEMPLATE = f"""<svg xmlns="http://www.w3.org/2000/svg" viewBox="-90 -45 {PLOT_WIDTH + 160} {PLOT_HEIGHT + 100}"
 font-family="sans-serif" font-size="12" text-anchor="middle" fill="#333" style="background: white">
<marker id="dot" overflow="visible" markerUnits="userSpaceOnUse"><circle r="2.5" fill="#2a6fbb"/></marker>
<text x="{PLOT_WIDTH / 2}" y="-18" font-size="16">{{title}}</text>
<text x="{PLOT_WIDTH / 2}" y="{PLOT_HEIGHT + 44}">{TIME_AXIS_LABEL}</text>
<text transform="rotate(-90)" x="{-PLOT_HEIGHT / 2}" y="-72">{{axis_label}}</text>
{{grid}}
<g fill="none" stroke="#2a6fbb" stroke-width="1.5" style="marker: url(#dot)">
{{lines}}
</g>
</svg>
"""


def _render_grid_lines(chart: dict, fraction: float) -> str:
    """Render the labelled vertical and horizontal grid lines at `fraction` of each axis."""
    x = PLOT_WIDTH * fraction
    y = PLOT_HEIGHT * (1 - fraction)
    micros = chart["first_us"] + fraction * (chart["last_us"] - chart["first_us"])
    time_label = str(np.datetime64(round(micros / 1e6), "s")).replace("T", " ")
    value = chart["min_value"] * (1 - fraction) + chart["max_value"] * fraction
    return (
        f'<path d="M{x} 0V{PLOT_HEIGHT}M0 {y}H{PLOT_WIDTH}" stroke="#ddd"/>'
        f'<text x="{x}" y="{PLOT_HEIGHT + 20}">{time_label}</text>'
        f'<text x="-8" y="{y + 4}" text-anchor="end">{value:.5g}</text>'
    )


def _render_svg(chart: dict) -> bytes:
    steps = range(_GRID_STEPS + 1) if chart["lines"] else ()
    return _SVG_TEMPLATE.format(
        title=escape(chart["chart_title"]),
        axis_label=escape(chart["axis_label"]),
        grid="\n".join(_render_grid_lines(chart, step / _GRID_STEPS) for step in steps),
        lines="\n".join(
            f'<polyline points="{points}"/>' for points in chart["lines"] or ()
        ),
    ).encode()


def _render_svg_batch(charts: pa.Array) -> pa.Array:
    return pa.array(map(_render_svg, charts.to_pylist()), pa.binary())


def _min_max_scale(value: str, low: str, high: str) -> Column:
    """Scale `value` from [`low`, `high`] to [0, 1], returning 0.5 if the bounds are equal."""
    return F.expr(f"coalesce(try_divide({value} - {low}, {high} - {low}), 0.5D)")


def _build_polylines(series: DataFrame, extents: DataFrame) -> DataFrame:
    """Build each chart's SVG `lines` from the first, min, max and last point per segment and pixel column.

    At most one segment crosses between adjacent pixel columns. Of the segments within a single column
    that share a top pixel, only the longest is visible and kept. Output size is thus bounded by resolution.
    """
    x = (
        _min_max_scale(
            "unix_micros(start_time)",
            "unix_micros(first_time)",
            "unix_micros(last_time)",
        )
        * PLOT_WIDTH
    )
    y = (1 - _min_max_scale("metric_value", "min_value", "max_value")) * PLOT_HEIGHT
    y_values_sql = "array(min_by(y, start_time), min(y), max(y), max_by(y, start_time))"
    points = with_segment_no(series.drop("axis_label", "chart_title")).filter(
        "metric_value IS NOT NULL"
    )
    segments = (
        join_lookup(points, extents.drop("axis_label", "chart_title"), _CHART_KEYS)
        .withColumns({"x": F.rint(x).cast("int"), "y": F.rint(y).try_cast("int")})
        .groupBy(*_CHART_KEYS, "segment_no", "x")
        .agg(F.expr(f"if(min(y) = max(y), array(min(y)), {y_values_sql}) AS heights"))
        .withColumn(
            "column",
            F.expr("array_join(transform(heights, y -> concat(x, ',', y)), ' ')"),
        )
        .groupBy(*_CHART_KEYS, "segment_no")
        .agg(
            F.expr(
                "struct(min(x) AS first_x, max(x) AS last_x, min(array_min(heights)) AS top) AS place"
            ),
            F.expr("max(array_max(heights)) AS bottom"),
            F.expr(
                "array_join(sort_array(collect_list(struct(x, column))).column, ' ') AS points"
            ),
        )
    )
    visible_segments = segments.groupBy(*_CHART_KEYS, "place").agg(
        F.expr("max(struct(bottom, points)).points AS points")
    )
    return visible_segments.groupBy(*_CHART_KEYS).agg(
        F.expr("sort_array(collect_list(struct(place, points))).points AS lines")
    )


def render_line_charts(series: DataFrame) -> DataFrame:
    """Return the time range, value range and `svg` of each series from `operators.series.build_metric_series`."""
    series = materialise(series)
    non_null_filter_sql = "FILTER (WHERE metric_value IS NOT NULL)"
    extents = series.groupBy(*_CHART_KEYS, "axis_label", "chart_title").agg(
        F.expr("count(metric_value) AS point_count"),
        F.expr(f"min(start_time) {non_null_filter_sql} AS first_time"),
        F.expr(f"max(start_time) {non_null_filter_sql} AS last_time"),
        F.expr("min(metric_value) AS min_value"),
        F.expr("max(metric_value) AS max_value"),
    )
    chart = F.expr("""struct(chart_title, axis_label, lines, min_value, max_value,
            unix_micros(first_time) AS first_us, unix_micros(last_time) AS last_us)""")
    charts_df = extents.join(
        _build_polylines(series, extents).hint("merge"), _CHART_KEYS, "left"
    )
    return charts_df.withColumn(
        "svg", F.arrow_udf(_render_svg_batch, "binary")(chart)
    ).drop("axis_label", "chart_title", "lines")
