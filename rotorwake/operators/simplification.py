"""Douglas-Peucker simplification of flight paths of any length.

The algorithm splits a *segment* at its farthest point and processes the halves independently. Segments
too large for one task are split with Spark aggregations; the rest are simplified within tasks. Both
apply the same rule, so the result does not depend on the size threshold.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotorwake.arrow_groups import rebatch_by_group
from rotorwake.functions.readings import total, euclidean_norm
from rotorwake.operators.motion import MAX_GAP_MS, get_path_points
from rotorwake.operators.skew import join_lookup, get_max_task_rows
from rotorwake.operators.timeline import row_no, run_no
from rotorwake.schemas import POSITION_COLUMNS
from rotorwake.sinks.tables import write_table
from rotorwake.storage import materialise, materialise_with_metrics, create_scratch_dir

_PIECE_KEYS = ["flight_id", "piece_no"]
_SEGMENT_KEYS = [*_PIECE_KEYS, "first", "last"]
_MAX_BROADCAST_CHUNKS = 100_000
_RESULT_COLUMNS = ["flight_id", "elapsed_s", "piece_no", *POSITION_COLUMNS]


def _douglas_peucker_mask(
    positions: np.ndarray, offsets: np.ndarray, tolerance_cm: float
) -> np.ndarray:
    """Return a mask of the points to keep in concatenated segments. Each iteration splits all segments once."""
    keep_mask = np.zeros(len(positions), dtype=bool)
    keep_mask[offsets[:-1]] = keep_mask[offsets[1:] - 1] = True
    pending = np.flatnonzero(~keep_mask)
    while pending.size:
        anchors = np.flatnonzero(keep_mask)
        next_anchor = np.searchsorted(anchors, pending)
        start = positions[anchors[next_anchor - 1]]
        chord = positions[anchors[next_anchor]] - start
        delta = positions[pending] - start
        length_sq = (chord * chord).sum(axis=1)
        projection = np.clip(
            (delta * chord).sum(axis=1) / np.where(length_sq > 0, length_sq, 1), 0, 1
        )
        distance = np.round(
            np.sqrt(((delta - projection[:, None] * chord) ** 2).sum(axis=1)), 6
        )

        is_segment_start = np.diff(next_anchor, prepend=-1) > 0
        max_distance = np.maximum.reduceat(distance, np.flatnonzero(is_segment_start))[
            np.cumsum(is_segment_start) - 1
        ]
        farthest = np.flatnonzero(
            (distance == max_distance) & (max_distance > tolerance_cm)
        )
        keep_mask[pending[farthest[np.diff(next_anchor[farthest], prepend=-1) > 0]]] = (
            True
        )
        pending = pending[(max_distance > tolerance_cm) & ~keep_mask[pending]]
    return keep_mask


def _simplify_batches(
    tolerance_cm: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_group(batches, [*_PIECE_KEYS, "segment"]):
        keep_mask = _douglas_peucker_mask(
            np.column_stack([batch[axis] for axis in POSITION_COLUMNS]),
            offsets,
            tolerance_cm,
        )
        yield batch.select(_RESULT_COLUMNS).filter(keep_mask)


def _finish(
    points: DataFrame, tolerance_cm: float, segment: Column | int = 0
) -> DataFrame:
    """Simplify each path piece, or each `segment` of a piece. Every group must fit in a single task."""
    return (
        points.select(*_RESULT_COLUMNS, F.lit(segment).alias("segment"))
        .repartition(*_PIECE_KEYS, "segment")
        .sortWithinPartitions(*_PIECE_KEYS, "segment", "elapsed_s")
        .mapInArrow(
            partial(_simplify_batches, tolerance_cm),
            points.select(*_RESULT_COLUMNS).schema,
        )
    )


def _point_struct() -> Column:
    return F.struct("point_no", *POSITION_COLUMNS)


def _distance_from_segment() -> Column:
    """Return a point's distance from the segment between `first` and `last`, matching `_douglas_peucker_mask`."""
    chord = [F.expr(f"last.{axis} - first.{axis}") for axis in POSITION_COLUMNS]
    delta = [F.expr(f"{axis} - first.{axis}") for axis in POSITION_COLUMNS]
    projection = F.try_divide(
        total(d * c for d, c in zip(delta, chord)), total(c * c for c in chord)
    )
    projection = F.least(F.greatest(projection, F.lit(0.0)), F.lit(1.0))
    return (
        F.rint(euclidean_norm(d - projection * c for d, c in zip(delta, chord)) * 1e6)
        / 1e6
    )


def _explode_by_chunk(segments: DataFrame, chunk_size: int) -> DataFrame:
    """Explode segments to one row per overlapping chunk (`stretch`). Joining on the chunk avoids hot keys."""
    chunks_sql = f"explode(sequence(first.point_no DIV {chunk_size}, last.point_no DIV {chunk_size})) AS stretch"
    return segments.selectExpr("*", chunks_sql)


def _is_on_segment() -> Column:
    return F.expr("point_no BETWEEN first.point_no AND last.point_no")


def _compute_chunk_bounds(points: DataFrame) -> DataFrame:
    """Return each chunk's first point and its eight bounding box corners, which have a null `point_no`."""
    axis_bounds = [
        [agg_func(axis).alias(axis) for agg_func in (F.min, F.max)]
        for axis in POSITION_COLUMNS
    ]
    corners = [
        F.struct(F.lit(None).cast("long").alias("point_no"), *corner)
        for corner in product(*axis_bounds)
    ]
    chunk_bounds = points.groupBy(*_PIECE_KEYS, "stretch").agg(
        F.array(F.min(_point_struct()), *corners).alias("outline")
    )
    return materialise(
        chunk_bounds.select(*_PIECE_KEYS, "stretch", F.inline("outline"))
    )


def _find_candidate_points(
    segments: DataFrame, chunk_bounds: DataFrame, points: DataFrame, chunk_size: int
) -> DataFrame:
    """Join each segment to the points of the chunks that could contain its farthest point.

    No point in a bounding box is farther from a segment than the box's farthest corner. A chunk is therefore
    pruned if all its corners are closer than one of the segment's actual points, allowing for rounding error.
    """
    distance = _distance_from_segment()
    candidate_chunks, metrics = materialise_with_metrics(
        _explode_by_chunk(segments, chunk_size)
        .join(chunk_bounds, [*_PIECE_KEYS, "stretch"])
        .groupBy(*_SEGMENT_KEYS, "stretch")
        .agg(
            F.max(distance).alias("at_most"),
            F.max(F.when(_is_on_segment(), distance).otherwise(0)).alias("reached"),
        )
        .withColumn(
            "reached", F.max("reached").over(Window.partitionBy(*_SEGMENT_KEYS))
        )
        .filter("at_most * (1 + 1e-9) + 1e-5 >= reached"),
        stretches=F.count("*"),
        low=F.min("stretch"),
        high=F.max("stretch"),
    )
    join_strategy = (
        "broadcast" if metrics["stretches"] <= _MAX_BROADCAST_CHUNKS else "merge"
    )
    points_in_range = points.filter(
        F.col("stretch").between(metrics["low"], metrics["high"])
    )
    return points_in_range.join(
        candidate_chunks.hint(join_strategy), [*_PIECE_KEYS, "stretch"]
    ).filter(_is_on_segment())


def _split_segments(segment_points: DataFrame, tolerance_cm: float) -> DataFrame:
    """Split each segment at its farthest point, or mark it `straight` if all points are within tolerance."""
    distance = _distance_from_segment()
    split_sql = "array((first, far AS last, false AS straight), (far AS first, last, false AS straight))"
    straight_sql = "array((first, last, true AS straight))"
    return (
        segment_points.groupBy(*_SEGMENT_KEYS)
        .agg(
            F.max(distance).alias("distance"),
            F.max_by(_point_struct(), F.struct(distance, -F.col("point_no"))).alias(
                "far"
            ),
        )
        .selectExpr(
            *_PIECE_KEYS,
            f"inline(if(distance > {tolerance_cm}D, {split_sql}, {straight_sql}))",
        )
    )


def _simplify_long_pieces(
    pieces: DataFrame, points: DataFrame, tolerance_cm: float, max_task_rows: int
) -> DataFrame:
    needs_split = F.expr(
        f"NOT straight AND last.point_no - first.point_no >= {max_task_rows}"
    )
    chunk_bounds = _compute_chunk_bounds(points)
    resolved = [pieces.withColumn("straight", F.lit(False)).limit(0)]
    unresolved = pieces
    unresolved_count = pieces.count()
    while unresolved_count:
        subsegments = _split_segments(
            _find_candidate_points(unresolved, chunk_bounds, points, max_task_rows),
            tolerance_cm,
        )
        subsegments, metrics = materialise_with_metrics(
            subsegments, unresolved=F.count_if(needs_split)
        )
        unresolved = subsegments.filter(needs_split)
        unresolved_count = metrics["unresolved"]
        resolved.append(subsegments.filter(~needs_split))
    segments = _explode_by_chunk(reduce(DataFrame.unionByName, resolved), max_task_rows)
    remaining_points = join_lookup(points, segments, [*_PIECE_KEYS, "stretch"]).filter(
        _is_on_segment()
        & F.expr("NOT straight OR point_no IN (first.point_no, last.point_no)")
    )
    # Deduplicate because adjacent segments share their split point.
    return _finish(
        remaining_points, tolerance_cm, segment=F.col("first.point_no")
    ).distinct()


def simplify_paths(
    archive: DataFrame, tolerance_cm: float = 10.0, max_gap_ms: int = MAX_GAP_MS
) -> DataFrame:
    """Simplify each flight path to within `tolerance_cm`. A gap longer than `max_gap_ms` starts a new piece."""
    timeline = get_path_points(archive)
    max_task_rows = get_max_task_rows(archive.sparkSession)
    is_gap = F.expr(f"point.ms - before.ms > {max_gap_ms}")
    points = timeline.scan(
        point=F.struct("ms"), piece_no=run_no(is_gap), point_no=row_no()
    )
    if timeline.is_split is None:
        return _finish(points, tolerance_cm)

    chunk_index = F.expr(f"point_no DIV {max_task_rows} AS stretch")
    long_flight_points = points.filter(timeline.is_split).select(
        *_RESULT_COLUMNS, "point_no", chunk_index
    )
    long_flight_points = write_table(
        long_flight_points, create_scratch_dir(archive.sparkSession, "path-points")
    )
    long_pieces = materialise(
        long_flight_points.groupBy(*_PIECE_KEYS)
        .agg(
            F.min(_point_struct()).alias("first"), F.max(_point_struct()).alias("last")
        )
        .filter(f"last.point_no - first.point_no >= {max_task_rows}")
    )
    short_piece_points = points.filter(~timeline.is_split).select(
        *_RESULT_COLUMNS, "point_no", chunk_index
    )
    short_piece_points = short_piece_points.unionByName(
        join_lookup(long_flight_points, long_pieces, _PIECE_KEYS, "left_anti")
    )
    return _finish(short_piece_points, tolerance_cm).unionByName(
        _simplify_long_pieces(
            long_pieces, long_flight_points, tolerance_cm, max_task_rows
        )
    )
