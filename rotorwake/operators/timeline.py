"""Ordered computations over skewed keys that may be too large for a single task.

A window partitioned by flight, run or topic partition sends all rows of a key to one task. That is
fine for a typical flight, but a test rig that logs for months is also a single flight. A `Timeline`
therefore counts the rows per key and splits skewed keys into consecutive *blocks* of bounded size.

Window functions run within blocks. Each block of a skewed key is also aggregated to one summary row,
and a second window over the summaries carries in the state of earlier blocks. The result is identical
to that of a window over the whole key, and non-skewed keys incur only the cost of that window.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rotorwake.operators.skew import (
    skewed_key_filter,
    oversized_key_filter,
    get_max_task_rows,
)
from rotorwake.storage import materialise

BLOCK = "block"
POINT = "point"
BEFORE = "before"

_CARRIED = "_carried"
_MIN_BLOCK_ID = -(2**63)
_FIXED_BLOCK_ROWS = 10_000  # Small enough to distribute blocks evenly across tasks


@dataclass(frozen=True)
class Fold:
    """An associative reduction in the aggregate, window and combine forms a scan needs. Ignores nulls."""

    aggregate: Callable[[Column, Column], Column]  # (value, sort key)
    window: Callable[[Column], Column]
    combine: Callable[
        [Column, Column], Column
    ]  # (result of earlier rows, result of later rows)


FIRST = Fold(
    lambda value, sort_key: F.min_by(value, F.when(F.isnotnull(value), sort_key)),
    lambda value: F.first(value, ignorenulls=True),
    F.coalesce,
)
LAST = Fold(
    lambda value, sort_key: F.max_by(value, F.when(F.isnotnull(value), sort_key)),
    lambda value: F.last(value, ignorenulls=True),
    lambda left, right: F.coalesce(right, left),
)
SUM = Fold(
    lambda value, _: F.sum(value),
    F.sum,
    lambda left, right: F.coalesce(left + right, left, right),
)
MAX = Fold(lambda value, _: F.max(value), F.max, F.greatest)


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """A cumulative aggregate of `value` within a key; null until the first non-null value."""

    fold: Fold
    value: Column
    with_current: bool = True
    of_steps: bool = False

    @property
    def contribution(self) -> Column:
        """The row's input to the aggregate. Step aggregates skip rows with a null point."""
        return F.when(F.isnotnull(POINT), self.value) if self.of_steps else self.value


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def running_first(value: Column | str) -> RunningAggregate:
    """Return the key's first non-null value."""
    return RunningAggregate(FIRST, _to_column(value))


def running_last(value: Column | str) -> RunningAggregate:
    """Return the last non-null value up to and including the current row."""
    return RunningAggregate(LAST, _to_column(value))


def previous_value(value: Column | str) -> RunningAggregate:
    """Return the last non-null value before the current row."""
    return RunningAggregate(LAST, _to_column(value), with_current=False)


def previous_max(value: Column | str) -> RunningAggregate:
    """Return the maximum value before the current row."""
    return RunningAggregate(MAX, _to_column(value), with_current=False)


def running_sum(value: Column | str) -> RunningAggregate:
    """Return the cumulative sum up to and including the current row."""
    return RunningAggregate(SUM, _to_column(value))


def row_no() -> RunningAggregate:
    """Return the 1-based row number within the key."""
    return running_sum(F.lit(1))


def running_step_sum(value: Column, with_current: bool = True) -> RunningAggregate:
    """Return the cumulative sum of an expression over `before` and `point`."""
    return RunningAggregate(SUM, value, with_current, of_steps=True)


def _is_run_start(is_boundary: Column) -> Column:
    return F.isnull(BEFORE) | is_boundary


def run_no(is_boundary: Column, with_current: bool = True) -> RunningAggregate:
    """Number runs of points from 1, starting a new run where `is_boundary` is true for `before` and `point`."""
    return running_step_sum(_is_run_start(is_boundary).cast("int"), with_current)


def run_start(is_boundary: Column, field: str | None = None) -> RunningAggregate:
    """Return the first point of the current run, or one `field` of it. Runs are defined as in `run_no`."""
    return RunningAggregate(
        LAST,
        F.when(
            _is_run_start(is_boundary), F.col(f"{POINT}.{field}" if field else POINT)
        ),
        of_steps=True,
    )


@dataclass(frozen=True, eq=False)
class Timeline:
    """A DataFrame of `rows` partitioned by non-null `keys` and ordered by `order`.

    `is_split` matches the keys that are split into blocks. Unless it is None, the rows have a
    `block` column that is non-decreasing in sort order and is 0 for unsplit keys.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_split: Column | None = None

    @classmethod
    def of(
        cls, rows: DataFrame, key: str, order: tuple[str, ...], block_expr: Column
    ) -> Self:
        """Build a timeline with at most `get_max_task_rows` rows per block. Reads `rows` more than once.

        `block_expr` gives candidate block IDs for skewed keys, such as ten-minute time buckets. If it
        fails, e.g. due to a frozen clock or many duplicates, the key is sorted and split by row count.
        """
        is_skewed = skewed_key_filter(rows, key)
        if is_skewed is None:
            return cls(rows, (key,), order)
        blocks = rows.withColumn(BLOCK, F.when(is_skewed, block_expr).otherwise(0))
        is_oversized = _misfits(blocks.filter(is_skewed), key)
        if is_oversized is not None:
            blocks = blocks.filter(~is_oversized).unionByName(
                _assign_fixed_size_blocks(rows.filter(is_oversized), [key, *order])
            )
        return cls(blocks, (key,), order, is_skewed)

    @property
    def block_keys(self) -> list[str]:
        """The columns that identify a block."""
        return list(self.keys) if self.is_split is None else [*self.keys, BLOCK]

    @property
    def in_block(self) -> WindowSpec:
        """A window partitioned by `block_keys` and ordered by `order`."""
        return Window.partitionBy(*self.block_keys).orderBy(*self.order)

    def with_rows(self, rows: DataFrame) -> Self:
        """Return a timeline with the same layout over derived `rows`, which must retain the `block_keys`."""
        return replace(self, rows=rows)

    def preceded_by(self, prefix_df: DataFrame) -> Self:
        """Prepend a few rows per key that sort before its existing rows. Missing columns are filled with null."""
        if self.is_split is not None:
            prefix_df = prefix_df.withColumn(
                BLOCK, F.when(self.is_split, _MIN_BLOCK_ID).otherwise(0)
            )
        return self.with_rows(
            self.rows.unionByName(prefix_df, allowMissingColumns=True)
        )

    def without_copies(self) -> Self:
        """Deduplicate each block by sort key. Requires no shuffle or sort beyond that of a scan."""
        is_duplicate = F.lag(self._place).over(self.in_block).eqNullSafe(self._place)
        return self.with_rows(
            self.rows.withColumn("_is_copy", is_duplicate)
            .filter("NOT _is_copy")
            .drop("_is_copy")
        )

    def attach(self, per_block: DataFrame) -> DataFrame:
        """Left-join at most one row per block onto the rows. Each task hashes only its own blocks' entries."""
        return self.rows.join(per_block.hint("shuffle_hash"), self.block_keys, "left")

    def scan(
        self, point: Column | None = None, **running_aggs: RunningAggregate
    ) -> DataFrame:
        """Add one column per running aggregate, named after its keyword.

        If `point` is given, also add the columns `point` and `before`, the previous non-null point.
        The pair forms a *step*, which `running_step_sum`, `run_no` and `run_start` aggregate.
        """
        rows = self.rows
        if point is not None:
            rows = rows.withColumns(
                {POINT: point, BEFORE: LAST.window(point).over(self._so_far(False))}
            )
        results = {
            name: agg.fold.window(agg.contribution).over(self._so_far(agg.with_current))
            for name, agg in running_aggs.items()
        }
        if self.is_split is None:
            return rows.withColumns(results)

        rows = self.with_rows(rows).attach(
            self._carried(rows.filter(self.is_split), running_aggs, point is not None)
        )
        if point is not None:
            rows = rows.withColumn(BEFORE, F.coalesce(BEFORE, f"{_CARRIED}.{BEFORE}"))
        for name, agg in running_aggs.items():
            results[name] = agg.fold.combine(F.col(f"{_CARRIED}.{name}"), results[name])
        return rows.withColumns(results).drop(_CARRIED)

    @property
    def _place(self) -> Column:
        return F.struct(*self.order) if len(self.order) > 1 else F.col(self.order[0])

    def _so_far(self, with_current: bool) -> WindowSpec:
        return self.in_block.rowsBetween(
            Window.unboundedPreceding, 0 if with_current else -1
        )

    def _carried(
        self,
        rows: DataFrame,
        running_aggs: Mapping[str, RunningAggregate],
        has_steps: bool,
    ) -> DataFrame:
        """Return a struct per block with the value of every running aggregate at the start of that block."""
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy(BLOCK)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        aggregates, carry_cols = [], []
        for name, agg in running_aggs.items():
            value, block_total = agg.contribution, F.col(name)
            if agg.of_steps:
                # A block's first step depends on an earlier block, so evaluate it on the summary rows.
                value, block_total = F.when(
                    F.isnotnull(BEFORE), value
                ), agg.fold.combine(value, block_total)
            aggregates.append(agg.fold.aggregate(value, self._place).alias(name))
            carry_cols.append(
                agg.fold.window(block_total).over(preceding_window).alias(name)
            )
        if has_steps:
            aggregates.append(FIRST.aggregate(F.col(POINT), self._place).alias(POINT))
            aggregates.append(
                LAST.aggregate(F.col(POINT), self._place).alias("_last_point")
            )
            carry_cols.append(F.col(BEFORE))

        summaries = rows.groupBy(*self.block_keys).agg(*aggregates)
        if has_steps:
            summaries = summaries.withColumn(
                BEFORE, LAST.window(F.col("_last_point")).over(preceding_window)
            )
        return summaries.select(*self.block_keys, F.struct(*carry_cols).alias(_CARRIED))


def _misfits(blocks: DataFrame, key: str) -> Column | None:
    """Return a filter for keys whose largest block size or block count exceeds `get_max_task_rows`."""
    per_block = blocks.groupBy(key, BLOCK).count()
    per_key = per_block.groupBy(key).agg(
        F.greatest(F.max("count"), F.count("*")).alias("most")
    )
    return oversized_key_filter(per_key, key, "most")


def _assign_fixed_size_blocks(rows: DataFrame, order: list[str]) -> DataFrame:
    """Assign distinct rows to fixed-size blocks and materialise them, as re-sorting could shift the boundaries."""
    block_id = F.expr(
        f"monotonically_increasing_id() DIV {min(get_max_task_rows(rows.sparkSession), _FIXED_BLOCK_ROWS)}"
    )
    return materialise(rows.distinct().orderBy(*order).withColumn(BLOCK, block_id))
