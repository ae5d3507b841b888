"""Distributions of the sensors over the whole archive."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rotorwake.functions.readings import finite, valid
from rotorwake.operators.samples import deduplicate_samples
from rotorwake.operators.skew import get_max_task_rows
from rotorwake.schemas import SENSORS
from rotorwake.sources.tables import literal_table
from rotorwake.storage import materialise_with_metrics

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
CLIPPED_SENSORS = ("height_cm", "speed_cms", "accel_z", "temp_c")

_VALUES_PER_ROW = 10  # a value and its count take a tenth of the room of a log row
_CLIPPED_SCHEMA = """
    sensor STRING, start_count BIGINT, kept_count BIGINT, rounds INT,
    kept_mean DOUBLE, kept_sd DOUBLE, kept_min DOUBLE, kept_max DOUBLE
"""


def compute_sensor_quantiles(
    archive: DataFrame, percents: Sequence[int] = PERCENTILES, accuracy: int = 4_000
) -> DataFrame:
    """Percentiles of every sensor's valid readings, to a rank error of 1/`accuracy`, in a single pass."""
    fractions = F.lit([percent / 100 for percent in percents])
    sketches = [
        F.struct(
            F.lit(sensor).alias("sensor"),
            F.count(reading).alias("valid_count"),
            F.percentile_approx(reading, fractions, accuracy).alias("estimates"),
        )
        for sensor, reading in zip(SENSORS, map(valid, SENSORS))
    ]
    return (
        archive.agg(F.array(*sketches).alias("sketches"))
        .select(F.inline("sketches"))
        .select("*", F.posexplode(F.lit(list(percents))).alias("place", "pct"))
        .selectExpr("sensor", "pct", "valid_count", "get(estimates, place) AS estimate")
    )


class _Moments(NamedTuple):
    """Of the readings that are left: their mean `shift` from the centre, and their summed `squares` around it."""

    readings: int
    shift: float
    squares: float
    least: float
    greatest: float


@dataclass
class _ClippingState:
    """How far one sensor has got: its readings from `low` to `high` are left, and `centre` lies among them."""

    sigmas: float
    low: float = -math.inf
    high: float = math.inf
    centre: float = 0.0
    start_count: int = 0
    passes: int = 0
    kept_count: int = 0
    kept: tuple[float | None, ...] = (
        None,
    ) * 4  # mean, deviation, least and greatest, once finished

    def advance(self, left: _Moments) -> bool:
        """Take in what is left; returns whether it must be measured again."""
        count = left.readings
        least = left.least
        greatest = left.greatest
        self.start_count = self.start_count or count
        measured_from, self.centre = self.centre, min(
            max(self.centre + left.shift, least), greatest
        )
        squares = (
            0.0
            if least == greatest
            else max(left.squares - count * left.shift * left.shift, 0.0)
        )
        if (
            least < greatest
            and squares < left.squares * 1e-3
            and self.centre != measured_from
        ):
            # Too far from the centre to trust the subtraction: measure again around the mean.
            return True
        sd = math.sqrt(squares / (count - 1)) if count > 1 else None
        low, high = (
            (self.centre - self.sigmas * sd, self.centre + self.sigmas * sd)
            if sd
            else (least, greatest)
        )
        if least < low or greatest > high:
            self.low, self.high, self.passes = (
                max(least, low),
                min(greatest, high),
                self.passes + 1,
            )
            return True
        self.kept_count, self.kept = count, (self.centre, sd, least, greatest)
        return False

    def result(self, sensor: str) -> tuple:
        """A row of `_CLIPPED_SCHEMA`."""
        return sensor, self.start_count, self.kept_count, self.passes, *self.kept


def _compute_moments(
    histogram: DataFrame, clippings: Mapping[str, _ClippingState]
) -> dict[str, _Moments]:
    """One aggregation for all these sensors. Those of which nothing is left are absent."""
    bounds = [
        [clipping.low, clipping.high, clipping.centre]
        for clipping in clippings.values()
    ]
    left = (
        histogram.withColumn(
            "bounds",
            F.map_from_arrays(F.lit(list(clippings)), F.lit(bounds))[F.col("sensor")],
        )
        .where("value BETWEEN bounds[0] AND bounds[1]")
        .withColumn("deviation", F.expr("value - bounds[2]"))
        .groupBy("sensor")
        .agg(
            F.sum("readings"),
            F.expr("sum(readings * deviation) / sum(readings)"),
            F.expr("sum(readings * deviation * deviation)"),
            F.min("value"),
            F.max("value"),
        )
    )
    return {sensor: _Moments(*moments) for sensor, *moments in left.collect()}


def _clip_large_histogram(
    histogram: DataFrame, sensors: Sequence[str], sigmas: float
) -> DataFrame:
    unfinished = clippings = {sensor: _ClippingState(sigmas) for sensor in sensors}
    while unfinished:
        measured = _compute_moments(histogram, unfinished)
        unfinished = {
            sensor: clippings[sensor]
            for sensor, left in measured.items()
            if clippings[sensor].advance(left)
        }
    rows = [clipping.result(sensor) for sensor, clipping in clippings.items()]
    return literal_table(histogram.sparkSession, rows, _CLIPPED_SCHEMA)


def _clip_small_histogram(histogram: DataFrame, sigmas: float) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_CLIPPED_SCHEMA))

    def clip(counts: pa.Table) -> pa.Table:
        values = counts["value"].to_numpy()
        readings = counts["readings"].to_numpy()
        clipping = _ClippingState(sigmas)
        while len(values):
            deviations = values - clipping.centre
            count = int(readings.sum())
            shift = (readings * deviations).sum() / count
            squares = (readings * deviations * deviations).sum()
            if not clipping.advance(
                _Moments(count, shift, squares, values.min(), values.max())
            ):
                break
            left = (clipping.low <= values) & (values <= clipping.high)
            values, readings = values[left], readings[left]
        return pa.table(
            [[field] for field in clipping.result(counts["sensor"][0].as_py())],
            schema=schema,
        )

    return histogram.groupBy("sensor").applyInArrow(clip, _CLIPPED_SCHEMA)


def sigma_clipped_summary(
    archive: DataFrame, sensors: Sequence[str] = CLIPPED_SENSORS, sigmas: float = 3.0
) -> DataFrame:
    """Statistics per sensor after removing readings beyond `sigmas` deviations, again until none is.

    The archive is read once, into a count per distinct reading, and what is left after each pass is
    a range of those. A sensor with few distinct readings is finished in a task. For the others each
    pass is one aggregation.
    """
    samples = deduplicate_samples(archive, **{name: finite(name) for name in sensors})
    readings = samples.unpivot([], list(sensors), "sensor", "value").where(
        "value IS NOT NULL"
    )
    histogram, sizes = materialise_with_metrics(
        readings.groupBy("sensor", "value").agg(F.count("*").alias("readings")),
        **{sensor: F.count_if(F.col("sensor") == sensor) for sensor in sensors},
    )
    most_values = get_max_task_rows(archive.sparkSession) * _VALUES_PER_ROW
    small = [sensor for sensor in sensors if 0 < sizes[sensor] <= most_values]
    return _clip_small_histogram(
        histogram.where(F.col("sensor").isin(small)), sigmas
    ).unionByName(
        _clip_large_histogram(
            histogram, [sensor for sensor in sensors if sensor not in small], sigmas
        )
    )
