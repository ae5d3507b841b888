"""Column expressions for validating sensor readings and computing derived metrics."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from rotorwake.schemas import RANGE_SENSORS, SENTINELS

_SENTINEL_LIST = ", ".join(f"{value}D" for value in SENTINELS)


def finite_sql(reading: str) -> str:
    """Return the SQL for `finite`. Spark orders NaN above infinity, so one comparison excludes both."""
    return f"CASE WHEN abs({reading}) < double('inf') THEN {reading} END"


def finite(reading: str) -> Column:
    """Return the reading, or null if it is missing (null, NaN or infinite)."""
    return F.expr(finite_sql(reading))


def all_finite(readings: Iterable[str]) -> Column:
    """Check whether all readings are non-null and finite."""
    return F.expr(
        " AND ".join(f"{finite_sql(reading)} IS NOT NULL" for reading in readings)
    )


def is_sentinel(distance: str) -> Column:
    """Check whether a height or range is the device's sentinel value for "too near" or "too far"."""
    return F.expr(f"coalesce({distance} IN ({_SENTINEL_LIST}), false)")


def valid_distance_or_null(distance: str) -> Column:
    """Return the height or range, or null if it is missing or a sentinel."""
    return F.expr(
        f"CASE WHEN {distance} NOT IN ({_SENTINEL_LIST}) THEN {finite_sql(distance)} END"
    )


def valid(sensor: str) -> Column:
    """Replace invalid readings in a log column with null. Only height and range sensors have sentinels."""
    return valid_distance_or_null(sensor) if sensor in RANGE_SENSORS else finite(sensor)


def positive_or_null(reading: str) -> Column:
    """Return the reading if it is finite and positive, else null. This excludes the zeros sent at start-up."""
    return F.expr(f"CASE WHEN {reading} > 0 THEN {finite_sql(reading)} END")


def coalesce_finite(*readings: str, default: float | None = None) -> Column:
    """Return the first finite reading, or `default` if there is none."""
    return F.coalesce(*map(finite, readings), F.lit(default).cast("double"))


def planar_speed(flow_x: Column, flow_y: Column) -> Column:
    """Compute ground speed as the magnitude of the optical flow vector."""
    return F.hypot(flow_x, flow_y)


def fast_round(value: Column, decimals: int) -> Column:
    """Round half away from zero. Spark's `round` converts each value to a string and is many times slower."""
    scale, magnitude = 10.0**decimals, F.abs(value)
    # Larger values have no precision left at this decimal place, so they are returned unchanged.
    return F.when(
        magnitude < 2**52 / scale,
        F.signum(value) * F.floor(magnitude * scale + 0.5) / scale,
    ).otherwise(value)


def total(terms: Iterable[Column]) -> Column:
    """Sum the terms; null if any term is null."""
    return reduce(add, terms)


def euclidean_norm(components: Iterable[Column]) -> Column:
    """Compute the Euclidean norm; null if any component is null."""
    return F.sqrt(total(component * component for component in components))


def heading_delta(yaw_from: Column, yaw_to: Column) -> Column:
    """Compute the heading change in degrees, normalised to [-180, 180)."""
    return F.pmod(yaw_to - yaw_from + 180.0, F.lit(360.0)) - 180.0
