"""Detect skewed keys and choose join strategies based on measured data sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwake.storage import materialise_with_metrics

TASK_ROWS_SETTING = "spark.rotorwake.taskRows"
DEFAULT_TASK_ROWS = 100_000
MAX_NAMED_KEYS = 1_000
BROADCAST_LIMIT_BYTES = 32 * 2**20


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key for a single task. This affects query plans but never results."""
    limit = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    if limit < 2:
        raise ValueError(f"{TASK_ROWS_SETTING} must be at least 2, not {limit}")
    return limit


def oversized_key_filter(sizes: DataFrame, key: str, size: str) -> Column | None:
    """Return a predicate matching every `key` whose `size` exceeds `get_max_task_rows`, or None if none does.

    Up to `MAX_NAMED_KEYS` keys are listed explicitly, which enables file skipping during scans.
    Above that limit, the predicate matches all keys.
    """
    oversized = sizes.filter(F.col(size) > get_max_task_rows(sizes.sparkSession))
    oversized_keys = [
        row[key] for row in oversized.orderBy(key).take(MAX_NAMED_KEYS + 1)
    ]
    if not oversized_keys:
        return None
    return (
        F.col(key).isin(oversized_keys)
        if len(oversized_keys) <= MAX_NAMED_KEYS
        else F.lit(True)
    )


def skewed_key_filter(rows: DataFrame, key: str) -> Column | None:
    """Apply `oversized_key_filter` to row counts. Only the key is read, and it is pre-aggregated before the shuffle."""
    return oversized_key_filter(rows.groupBy(key).count(), key, "count")


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table with one row per key to `rows`, which may be skewed.

    The lookup is materialised and measured first. If it fits in `BROADCAST_LIMIT_BYTES`, it is broadcast to avoid
    shuffling `rows`. Otherwise a sort-merge join is used, and adaptive query execution splits skewed partitions.
    """
    size_bytes = F.coalesce(
        F.sum(F.octet_length(F.to_json(F.struct(*lookup.columns)))), F.lit(0)
    )
    lookup, metrics = materialise_with_metrics(lookup, size=size_bytes)
    join_strategy = "broadcast" if metrics["size"] <= BROADCAST_LIMIT_BYTES else "merge"
    return rows.join(lookup.hint(join_strategy), list(keys), how)
