"""Exact k-nearest-neighbour search in low dimensions, without a cross join.

Space is recursively partitioned at quantiles until each *cell* is small enough for one task. Each
query point first searches its own cell to get an upper bound on the distance to its neighbours.
It then searches only the cells whose bounding boxes intersect that radius.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotorwake.operators.skew import join_lookup, get_max_task_rows
from rotorwake.storage import materialise

CELL_CAPACITY = 2_048

_MAX_CHILD_CELLS = 16
_SEARCHES_PER_CHUNK = 512
_ROUNDING_TOLERANCE_FACTOR = 1 + 1e-9


def _compute_bounding_boxes(points: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Return each cell's `parent`, `size` and bounding box, with its split `axis` and split points (`cuts`)."""
    probabilities = [i / _MAX_CHILD_CELLS for i in range(1, _MAX_CHILD_CELLS)]
    return (
        points.groupBy("cell", "parent")
        .agg(
            F.count("*").alias("size"),
            F.array(*map(F.min, axes)).alias("low"),
            F.array(*map(F.max, axes)).alias("high"),
            F.array(
                *(F.percentile_approx(axis, probabilities, 200) for axis in axes)
            ).alias("quantiles"),
        )
        .withColumn("widths", F.expr("zip_with(high, low, (a, b) -> a - b)"))
        .withColumn(
            "axis", F.expr("int(array_position(widths, array_max(widths))) - 1")
        )
        .withColumn("cuts", F.expr("quantiles[axis]"))
        .drop("quantiles")
    )


def _split_oversized_cells(
    points: DataFrame, boxes: DataFrame, axes: Sequence[str], capacity: int
) -> DataFrame:
    """Reassign the points of cells that exceed `capacity` to child cells. Other cells are unchanged."""
    stride_sql = f"greatest(1, {_MAX_CHILD_CELLS} * {capacity} DIV (2 * size))"
    oversized_cells = boxes.where(F.col("size") > capacity).selectExpr(
        "cell",
        "axis",
        f"filter(cuts, (cut, place) -> (place + 1) % {stride_sql} = 0) AS cuts",
        "high[axis] AS top",
        "sqrt(aggregate(widths, 0D, (squares, width) -> squares + width * width)) AS diagonal",
    )
    coordinate_sql = f"array({', '.join(axes)})[axis]"
    # Points at the axis maximum go to the last child, so a split point equal to the maximum still splits the cell.
    child_index_sql = (
        f"size(filter(cuts, cut -> cut < {coordinate_sql} OR {coordinate_sql} = top))"
    )
    return join_lookup(points, oversized_cells, ["cell"], "left").selectExpr(
        "id",
        *axes,
        "copy_no",
        f"if(cuts IS NULL, cell, concat(cell, '.', {child_index_sql})) AS cell",
        "cell AS parent",
        "coalesce(diagonal, radius) AS radius",
    )


def _search_cells(
    queries: DataFrame, points: DataFrame, axes: Sequence[str], k: int
) -> DataFrame:
    """Return the `k` nearest points in each query's assigned cell, including ties."""
    columns = list(axes)

    def search_cell(
        queries_pdf: pd.DataFrame, candidates_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        candidate_coords = candidates_pdf[columns].to_numpy()
        kth_index = min(k, len(candidates_pdf)) - 1
        matches = []
        for start in range(0, max(len(queries_pdf), 1), _SEARCHES_PER_CHUNK):
            chunk = queries_pdf.iloc[start : start + _SEARCHES_PER_CHUNK]
            squared_distances = sum(
                (chunk[[axis]].to_numpy() - candidate_coords[:, i]) ** 2
                for i, axis in enumerate(columns)
            )
            query_indices, candidate_indices = np.nonzero(
                squared_distances
                <= np.partition(squared_distances, kth_index, axis=1)[:, [kth_index]]
            )
            matches.append(
                chunk.iloc[query_indices][[*columns, "radius"]].assign(
                    id=candidates_pdf["id"].to_numpy()[candidate_indices],
                    distance=np.sqrt(
                        squared_distances[query_indices, candidate_indices]
                    ),
                )
            )
        return pd.concat(matches)

    schema = points.select(
        *axes, "radius", "id", F.lit(0.0).alias("distance")
    ).schema.toNullable()
    # Salt cells with many queries to spread them over several tasks, replicating the candidates to each.
    cell_queries = materialise(queries.select("cell", "radius", *axes))
    salt_counts = cell_queries.groupBy("cell").agg(
        F.ceil(F.count("*") / get_max_task_rows(points.sparkSession)).alias("shares")
    )
    salt = F.pmod(F.xxhash64(*axes), "shares").alias("share")
    cell_queries = join_lookup(cell_queries, salt_counts, ["cell"]).select(
        "cell", salt, "radius", *axes
    )
    # Both sides share a lineage, so alias the columns to give them distinct attributes.
    cell_candidates = points.join(salt_counts, "cell").select(
        *(F.col(name).alias(name) for name in ("cell", "id", *axes)),
        F.expr("explode(sequence(0L, shares - 1)) AS share"),
    )
    return (
        cell_queries.groupBy("cell", "share")
        .cogroup(cell_candidates.groupBy("cell", "share"))
        .applyInPandas(search_cell, schema)
    )


def _route_to_child_cells(
    queries: DataFrame, boxes: DataFrame, axes: Sequence[str]
) -> DataFrame:
    """Route each query to the child cells whose bounding boxes intersect its search radius."""
    child_cells = boxes.groupBy(F.col("parent").alias("cell")).agg(
        F.expr("collect_list(struct(cell, low, high)) AS parts")
    )
    axis_distances = (
        f"greatest(part.low[{i}] - {axis}, {axis} - part.high[{i}], 0D)"
        for i, axis in enumerate(axes)
    )
    within_radius_sql = f"sqrt({' + '.join(f'pow({distance}, 2)' for distance in axis_distances)}) <= radius * {_ROUNDING_TOLERANCE_FACTOR}D"
    return join_lookup(queries, child_cells, ["cell"]).selectExpr(
        *axes,
        "radius",
        f"explode(filter(parts, part -> {within_radius_sql}).cell) AS cell",
    )


def find_nearest_neighbours(
    items: DataFrame,
    id_column: str,
    axes: Sequence[str],
    k: int,
    capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Return each item's `k` nearest neighbours as `match_rank`, `neighbour` and Euclidean `distance`.

    Self-matches are excluded and ties are broken by lowest id. Items with identical coordinates share
    one query and contribute at most `k + 1` candidates, so duplicates do not skew the search.
    """
    if capacity <= k:
        raise ValueError(f"a cell must hold more than k = {k} points, not {capacity}")
    items = items.select(F.col(id_column).alias("id"), *axes)
    candidate_count = k + 1  # Allow for a self-match
    points = materialise(
        items.withColumn(
            "copy_no", F.row_number().over(Window.partitionBy(*axes).orderBy("id"))
        )
        .where(F.col("copy_no") <= candidate_count)
        .selectExpr("*", "'' AS cell", "'' AS parent", "double('inf') AS radius")
    )
    levels = [materialise(_compute_bounding_boxes(points, axes))]
    while not levels[-1].where(F.col("size") > capacity).isEmpty():
        points = materialise(_split_oversized_cells(points, levels[-1], axes, capacity))
        levels.append(materialise(_compute_bounding_boxes(points, axes)))

    matches = _search_cells(points.where("copy_no = 1"), points, axes, candidate_count)
    if len(levels) > 1:
        # If a cell has too few points, fall back to the diagonal of the cell it was split from.
        radius = F.expr(
            f"if(count(*) >= {candidate_count}, max(distance), max(radius)) AS radius"
        )
        queries = matches.groupBy(*axes).agg(radius).withColumn("cell", F.lit(""))
        for boxes in levels[1:]:
            queries = _route_to_child_cells(materialise(queries), boxes, axes)
        matches = _search_cells(queries, points, axes, candidate_count)

    nearest_matches = (
        matches.withColumn(
            "place",
            F.row_number().over(Window.partitionBy(*axes).orderBy("distance", "id")),
        )
        .where(F.col("place") <= candidate_count)
        .groupBy(*axes)
        .agg(F.sort_array(F.collect_list(F.struct("distance", "id"))).alias("nearest"))
    )
    return (
        join_lookup(items, nearest_matches, axes)
        .selectExpr(
            "id",
            f"posexplode(slice(filter(nearest, other -> other.id <> id), 1, {k})) AS (place, other)",
        )
        .selectExpr(
            f"id AS {id_column}",
            "place + 1 AS match_rank",
            "other.id AS neighbour",
            "other.distance",
        )
    )
