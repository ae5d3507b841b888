"""Pairwise Pearson correlation between sensors, using the samples where both readings are valid.

As SQL aggregates the 136 pairs cost 136 updates per sample. Instead, each task reduces its partition to a
few moments per pair with NumPy, and Spark merges the partial results (Chan, Golub and LeVeque, "Updating
Formulae and a Pairwise Algorithm for Computing Sample Variances", 1979).
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rotorwake.functions.readings import valid
from rotorwake.operators.samples import deduplicate_samples
from rotorwake.schemas import SENSORS
from rotorwake.sources.tables import literal_table

_SENSOR_PAIRS = list(combinations(sorted(SENSORS), 2))
_MOMENT_SCHEMA = "sensor_a STRING, sensor_b STRING, moments ARRAY<DOUBLE>"
_RESULT_SCHEMA = (
    "sensor_a STRING, sensor_b STRING, pair_count BIGINT, correlation DOUBLE"
)


class _Moments(NamedTuple):
    """Count, means, and centred sums of squares and cross-products for a set of (x, y) pairs."""

    size: float = 0.0
    mean_x: float = 0.0
    mean_y: float = 0.0
    xx: float = 0.0
    yy: float = 0.0
    xy: float = 0.0

    @classmethod
    def of(cls, x: np.ndarray, y: np.ndarray) -> Self:
        if not len(x):
            return cls()
        # Shift by the first value so that a constant sensor has deviations of exactly 0.
        mean_x = x[0] + (x - x[0]).mean()
        mean_y = y[0] + (y - y[0]).mean()
        dx, dy = x - mean_x, y - mean_y
        return cls(
            len(x), mean_x, mean_y, (dx * dx).sum(), (dy * dy).sum(), (dx * dy).sum()
        )

    def merge(self, other: Self) -> Self:
        if not self.size or not other.size:
            return self if self.size else other
        size = self.size + other.size
        dx = other.mean_x - self.mean_x
        dy = other.mean_y - self.mean_y
        weight = self.size * other.size / size
        return type(self)(
            size,
            self.mean_x + dx * other.size / size,
            self.mean_y + dy * other.size / size,
            self.xx + other.xx + weight * dx * dx,
            self.yy + other.yy + weight * dy * dy,
            self.xy + other.xy + weight * dx * dy,
        )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    moments = dict.fromkeys(_SENSOR_PAIRS, _Moments())
    for batch in batches:
        readings = {
            name: batch[name].to_numpy(zero_copy_only=False) for name in SENSORS
        }
        valid_masks = {name: ~np.isnan(values) for name, values in readings.items()}
        for a, b in _SENSOR_PAIRS:
            pair_mask = valid_masks[a] & valid_masks[b]
            moments[a, b] = moments[a, b].merge(
                _Moments.of(readings[a][pair_mask], readings[b][pair_mask])
            )
    yield pa.RecordBatch.from_pylist(
        [
            {"sensor_a": a, "sensor_b": b, "moments": moments[a, b]}
            for a, b in _SENSOR_PAIRS
        ]
    )


def _compute_correlation(pair: pa.Table) -> pa.Table:
    merged = reduce(
        _Moments.merge, (_Moments(*moments) for moments in pair["moments"].to_pylist())
    )
    denominator = math.sqrt(merged.xx) * math.sqrt(merged.yy)
    return (
        pair.select(["sensor_a", "sensor_b"])[:1]
        .append_column("pair_count", pa.array([int(merged.size)]))
        .append_column(
            "correlation",
            pa.array(
                [round(merged.xy / denominator, 9) if denominator else None],
                pa.float64(),
            ),
        )
    )


def sensor_correlations(archive: DataFrame) -> DataFrame:
    """Return one row per sensor pair. The correlation is null if either sensor is constant."""
    samples = deduplicate_samples(
        archive, **{name: valid(name) for name in SENSORS}
    ).select(*SENSORS)
    # An empty archive runs no tasks, so add empty moments to keep every pair in the output.
    empty_moments_df = literal_table(
        archive.sparkSession,
        [(a, b, _Moments()) for a, b in _SENSOR_PAIRS],
        _MOMENT_SCHEMA,
    )
    partial_moments_df = samples.mapInArrow(
        _compute_partition_moments, _MOMENT_SCHEMA
    ).unionByName(empty_moments_df)
    return partial_moments_df.groupBy("sensor_a", "sensor_b").applyInArrow(
        _compute_correlation, _RESULT_SCHEMA
    )
