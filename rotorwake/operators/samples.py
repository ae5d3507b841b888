"""Deduplicate archive rows into samples, ordered within each flight where needed.

Archive rows with the same `flight_id` and `elapsed_s` are exact duplicates, and
`elapsed_s` has millisecond precision. Long flights are split into ten-minute blocks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwake.functions.times import to_milliseconds
from rotorwake.operators.timeline import Timeline
from rotorwake.schemas import LOG_COLUMNS

BLOCK_MS = 600_000


def _select_sample_columns(
    archive: DataFrame, cols: tuple[str, ...], derived_cols: dict[str, Column]
) -> DataFrame:
    return archive.select(
        "flight_id",
        "elapsed_s",
        *cols,
        *(expr.alias(name) for name, expr in derived_cols.items()),
    )


def deduplicate_samples(
    archive: DataFrame, *cols: str, **derived_cols: Column
) -> DataFrame:
    """Return one row per sample with `flight_id`, `elapsed_s`, `cols` and `derived_cols`."""
    return _select_sample_columns(archive, cols, derived_cols).distinct()


def select_with_elapsed_ms(
    archive: DataFrame, *cols: str, **derived_cols: Column
) -> DataFrame:
    """Select the same columns as `deduplicate_samples` plus elapsed time as integer `ms`, keeping duplicates."""
    return _select_sample_columns(
        archive, cols, {**derived_cols, "ms": to_milliseconds("elapsed_s")}
    )


def build_sample_timeline(
    archive: DataFrame, *cols: str, **derived_cols: Column
) -> Timeline:
    """Build a deduplicated timeline, keyed by flight, from the output of `select_with_elapsed_ms`."""
    samples = select_with_elapsed_ms(archive, *cols, **derived_cols)
    return Timeline.of(
        samples, "flight_id", ("ms",), F.expr(f"ms DIV {BLOCK_MS}")
    ).without_copies()


def deduplicate_full_samples(archive: DataFrame) -> DataFrame:
    """Deduplicate samples, keeping all columns. Rows are clustered by flight and sorted for efficient storage."""
    return build_sample_timeline(archive, logged=F.struct(*LOG_COLUMNS)).rows.select(
        "flight_id", "logged.*"
    )
