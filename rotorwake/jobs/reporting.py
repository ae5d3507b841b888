"""Logging helpers for jobs.

When a job cannot produce part of the requested output, it logs an error and continues with the rest.
The CLI then exits with a non-zero code.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def log_value_counts(rows: DataFrame, column: str, label: str) -> dict[str, int]:
    """Log and return the row count for each value of a column with a small, fixed set of values."""
    counts = dict(sorted(rows.groupBy(column).count().collect()))
    log.info(
        "%s by %s: %s",
        label,
        column,
        ", ".join(f"{value} {count}" for value, count in counts.items()) or "none",
    )
    return counts


def log_rows(rows: DataFrame, message: Column, is_error: Column | bool = False) -> None:
    """Log one warning or error per row, fetching messages to the driver one partition at a time."""
    for text, row_is_error in (
        rows.select(message, F.lit(is_error)).hint("rebalance").toLocalIterator()
    ):
        log.log(logging.ERROR if row_is_error else logging.WARNING, "%s", text)
