"""Recurrences: calculations in which each row depends on the result of the previous row.

Window functions cannot express these, but a large key still does not have to run in a single task. Each
of its blocks is reduced to a compact *summary* of its state transition. A prefix scan over the summaries
gives each block its exact initial state, and all blocks are then processed in parallel.
"""

from collections.abc import Iterator, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rotorwake.arrow_groups import rebatch_by_group
from rotorwake.operators.timeline import Timeline

Numbers = Sequence[float]

_NUMBER_LIST = pa.list_(pa.float64())
# Use an empty array instead of null: Spark takes quadratic time to convert consecutive null lists to Arrow.
_EMPTY_ARRAY_SQL = "CAST(array() AS ARRAY<DOUBLE>)"


class Recurrence(Protocol):
    """A recurrence that is vectorised over multiple blocks.

    `series` holds the input columns, with NaN for null. Block i is the slice `offsets[i]:offsets[i + 1]`.
    """

    output_schema: str

    def initial(self) -> Numbers:
        """Return the state before the first row of a key."""

    def summarise(self, offsets: np.ndarray, *series: np.ndarray) -> list[Numbers]:
        """Return a bounded-size summary of each block for use by `advance`."""

    def advance(self, state: Numbers, summary: Numbers) -> Numbers:
        """Return the state after a block, given its initial `state` and its `summary`."""

    def replay(
        self, states: list[Numbers], offsets: np.ndarray, *series: np.ndarray
    ) -> tuple[Numbers, np.ndarray]:
        """Run blocks from their initial `states`; return per-block row counts and all output rows (NaN for null)."""


def _to_numpy_columns(
    batch: pa.RecordBatch, input_cols: Sequence[str]
) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in input_cols]


def _compute_initial_states(
    timeline: Timeline, input_cols: Sequence[str], recurrence: Recurrence
) -> DataFrame:
    """Return the initial state of each block of a split key, in the `numbers` column."""
    keys = timeline.keys
    block_keys = timeline.block_keys

    def build_block_batch(
        blocks: pa.RecordBatch, values: list[Numbers]
    ) -> pa.RecordBatch:
        return blocks.select(block_keys).append_column(
            "numbers", pa.array(values, _NUMBER_LIST)
        )

    def summarise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(batches, block_keys):
            yield build_block_batch(
                batch.take(offsets[:-1]),
                recurrence.summarise(offsets, *_to_numpy_columns(batch, input_cols)),
            )

    def propagate_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = state = None
        for batch in batches:
            states = []
            for *key, summary in zip(
                *(batch[name].to_pylist() for name in (*keys, "numbers"))
            ):
                if key != current_key:
                    current_key, state = key, recurrence.initial()
                states.append(state)
                state = recurrence.advance(state, summary)
            yield build_block_batch(batch, states)

    schema = timeline.rows.selectExpr(
        *block_keys, f"{_EMPTY_ARRAY_SQL} AS numbers"
    ).schema
    return (
        timeline.rows.where(timeline.is_split)
        .sortWithinPartitions(*block_keys, *timeline.order)
        .mapInArrow(summarise_blocks, schema)
        .repartition(*keys)
        .sortWithinPartitions(*block_keys)
        .mapInArrow(propagate_states, schema)
    )


def apply_recurrence(
    timeline: Timeline, input_cols: Sequence[str], recurrence: Recurrence
) -> DataFrame:
    """Apply `recurrence` to `input_cols` for each key and return the key and output columns."""
    keys = list(timeline.keys)
    block_keys = timeline.block_keys
    schema = StructType(
        [
            *timeline.rows.select(*keys).schema,
            *StructType.fromDDL(recurrence.output_schema),
        ]
    )
    output_fields = list(to_arrow_schema(schema))[len(keys) :]

    def replay_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(batches, block_keys):
            states = [
                state or recurrence.initial()
                for state in batch["numbers"].take(offsets[:-1]).to_pylist()
            ]
            row_counts, outputs = recurrence.replay(
                states, offsets, *_to_numpy_columns(batch, input_cols)
            )
            result = batch.select(keys).take(np.repeat(offsets[:-1], row_counts))
            for field, column in zip(output_fields, outputs.T):
                result = result.append_column(
                    field, pa.array(column, from_pandas=True).cast(field.type)
                )
            yield result

    input_df = timeline.rows.select(
        *dict.fromkeys((*block_keys, *timeline.order, *input_cols))
    ).repartition(*block_keys)
    if timeline.is_split is None:
        with_state_df = input_df.withColumn("numbers", F.expr(_EMPTY_ARRAY_SQL))
    else:
        blocks = timeline.with_rows(input_df)
        with_state_df = blocks.attach(
            _compute_initial_states(blocks, input_cols, recurrence)
        )
        with_state_df = with_state_df.withColumn(
            "numbers", F.expr(f"coalesce(numbers, {_EMPTY_ARRAY_SQL})")
        )
    return with_state_df.sortWithinPartitions(*block_keys, *timeline.order).mapInArrow(
        replay_blocks, schema
    )
