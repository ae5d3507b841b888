"""Rolling-window operations over the samples within a time radius of each sample.

Spark recomputes a sliding range frame for every row, which takes quadratic time on a rig that logs
a thousand samples per second. These operators avoid that cost at any sampling rate.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotorwake.arrow_groups import rebatch_by_group
from rotorwake.operators.samples import select_with_elapsed_ms
from rotorwake.operators.skew import skewed_key_filter
from rotorwake.operators.timeline import BLOCK, Timeline
from rotorwake.session import get_shuffle_partitions

_MIN_BLOCK_MS = 60_000
_MARGINS_PER_BLOCK = 10


def samples_with_margin(
    archive: DataFrame, margin_ms: int, *columns: str, **derived_columns: Column
) -> Timeline:
    """Build a timeline like `build_sample_timeline`, extending each block by `margin_ms` on both sides.

    Any window that fits within the margin is then complete for the block's own samples. Call
    `drop_margin` afterwards. A block has at most one sample per millisecond, and partitioning
    does not depend on sensor values.
    """
    rows = select_with_elapsed_ms(
        archive, *columns, **derived_columns, in_margin=F.lit(False)
    )
    is_skewed = skewed_key_filter(rows, "flight_id")
    block_ms = max(_MIN_BLOCK_MS, _MARGINS_PER_BLOCK * margin_ms)
    if is_skewed is not None:
        block_ids_sql = f"sequence(greatest(ms - {margin_ms}, 0) DIV {block_ms}, (ms + {margin_ms}) DIV {block_ms})"
        exploded_df = (
            rows.where(is_skewed)
            .distinct()
            .withColumn(BLOCK, F.explode(F.expr(block_ids_sql)))
        )
        unsplit_df = rows.where(~is_skewed).withColumn(BLOCK, F.lit(0))
        rows = unsplit_df.unionByName(
            exploded_df.withColumn("in_margin", F.expr(f"{BLOCK} <> ms DIV {block_ms}"))
        )
    timeline = Timeline(rows, ("flight_id",), ("ms",), is_skewed)
    partitioned_df = rows.repartition(
        get_shuffle_partitions(rows.sparkSession), *timeline.block_keys
    )
    return timeline.with_rows(partitioned_df).without_copies()


def drop_margin(samples: DataFrame) -> DataFrame:
    """Drop the margin rows added by `samples_with_margin`, leaving each sample in its own block only."""
    return samples.where("NOT in_margin").drop("in_margin")


def filter_near_marked(
    samples: Timeline, is_marked: Column, radius_ms: int
) -> Timeline:
    """Keep the samples within `radius_ms` of a sample matching `is_marked`. Requires no additional sort."""
    lookahead_window = samples.in_block.rangeBetween(
        Window.unboundedPreceding, radius_ms
    )
    marked_df = samples.rows.withColumn(
        "_mark_ms", F.max(F.when(is_marked, F.col("ms"))).over(lookahead_window)
    )
    return samples.with_rows(
        marked_df.where(f"ms - _mark_ms <= {radius_ms}").drop("_mark_ms")
    )


def shift_within(samples: Timeline, column: str, offset: int, radius_ms: int) -> Column:
    """Return `column` from `offset` samples ahead (behind if negative), or null if beyond `radius_ms`."""
    distance_ms = F.abs(F.lead("ms", offset).over(samples.in_block) - F.col("ms"))
    return F.when(
        distance_ms <= radius_ms, F.lead(column, offset).over(samples.in_block)
    )


def first_between(
    samples: Timeline, column: str, from_ms: int, to_ms: int, output_col: str
) -> DataFrame:
    """Add `output_col` with `column` from the first sample `from_ms` (> 0) to `to_ms` later, or null if none."""
    with_next_df = samples.rows.withColumn(
        output_col, F.lead(F.struct("ms", column)).over(samples.in_block)
    )
    # The candidate is the successor of the last sample before the start of the range.
    candidate = F.last(output_col).over(
        samples.in_block.rangeBetween(Window.unboundedPreceding, from_ms - 1)
    )
    value_in_range = F.expr(
        f"CASE WHEN {output_col}.ms - ms <= {to_ms} THEN {output_col}.{column} END"
    )
    return with_next_df.withColumn(output_col, candidate).withColumn(
        output_col, value_in_range
    )


def rolling_max(
    samples: Timeline, column: str, radius_ms: int, output_col: str
) -> DataFrame:
    """Add `output_col` with the maximum of `column` within `radius_ms` of each sample.

    Time is divided into buckets as wide as the window, so each window is a suffix of one bucket and
    a prefix of the next. Both are computed as running maxima (van Herk, 1992; Gil and Werman, 1993).
    """

    def bucket_id(shift_ms: int, direction: int) -> Column:
        return direction * F.expr(
            f"(ms + {radius_ms + shift_ms}) DIV {2 * radius_ms + 1}"
        )

    def running_max(direction: int) -> Column:
        entry = F.when(
            F.isnotnull(column),
            F.struct(bucket_id(0, direction).alias("period"), column),
        )
        window = Window.partitionBy(*samples.block_keys).orderBy(
            F.asc("ms") if direction > 0 else F.desc("ms")
        )
        return F.max(entry).over(
            window.rangeBetween(Window.unboundedPreceding, radius_ms)
        )

    rows, partial_maxima = samples.rows, []
    for temp_col, direction in (("_ahead", 1), ("_behind", -1)):
        rows = rows.withColumn(temp_col, running_max(direction))
        partial_maxima.append(
            F.when(
                F.col(temp_col)["period"]
                == bucket_id(direction * radius_ms, direction),
                F.col(temp_col)[column],
            )
        )
    return rows.withColumn(output_col, F.greatest(*partial_maxima)).drop(
        "_behind", "_ahead"
    )


def rolling_median(samples: Timeline, column: str, radius_ms: int) -> DataFrame:
    """Add the exact `median` and `count` of a non-null `column` within `radius_ms` of each sample."""
    block_keys = samples.block_keys

    def add_medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, boundaries in rebatch_by_group(batches, block_keys):
            # Put all blocks on one time axis, spaced so that no window crosses a block boundary.
            deltas_ms = np.minimum(
                np.diff(batch["ms"].to_numpy(), prepend=0), radius_ms + 1
            )
            deltas_ms[boundaries[:-1]] = radius_ms + 1
            values = pd.Series(
                batch[column].to_numpy(), pd.to_timedelta(deltas_ms.cumsum(), "ms")
            )
            window = values.rolling(
                pd.Timedelta(2 * radius_ms, "ms"), center=True, closed="both"
            )
            batch = batch.append_column("median", pa.array(window.median()))
            yield batch.append_column("count", pa.array(window.count(), pa.int64()))

    schema = samples.rows.selectExpr(
        "*", "double(NULL) AS median", "bigint(NULL) AS count"
    ).schema
    partitioned_df = samples.rows.repartition(
        get_shuffle_partitions(samples.rows.sparkSession), *block_keys
    )
    return partitioned_df.sortWithinPartitions(*block_keys, "ms").mapInArrow(
        add_medians, schema
    )
