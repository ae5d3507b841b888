"""Sampling cadence metrics: sample rate, gaps and schedule resets."""

import math
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorwake.operators.recurrence import Numbers, apply_recurrence
from rotorwake.operators.samples import build_sample_timeline
from rotorwake.operators.timeline import previous_value, previous_max, row_no
from rotorwake.storage import materialise

# The logger targets 2 Hz. A sample within the jitter tolerance still counts as on time.
PERIOD_MS = 500
JITTER_MS = 50


def cadence_report(
    archive: DataFrame, period_ms: int = PERIOD_MS, jitter_ms: int = JITTER_MS
) -> DataFrame:
    """Report each flight's sampling rate, gaps, and time lost in gaps longer than period plus jitter."""
    late_filter = f"FILTER (WHERE gap_ms > {period_ms + jitter_ms})"
    duration_s = "(max(ms) - min(ms)) / 1000D"
    return (
        build_sample_timeline(archive)
        .scan(ms_before=previous_value("ms"))
        .withColumn("gap_ms", F.expr("ms - ms_before"))
        .groupBy("flight_id")
        .agg(
            F.expr("count(*) AS samples"),
            F.expr(f"{duration_s} AS duration_s"),
            F.expr(f"try_divide(count(gap_ms), {duration_s}) AS rate_hz"),
            # The exact median keeps a count per distinct gap. Gaps add up to the duration, so a
            # flight of D ms has fewer than sqrt(2 D) distinct ones: 250,000 for a whole year.
            F.expr("median(gap_ms) / 1000 AS median_gap_s"),
            F.expr("max(gap_ms) / 1000D AS max_gap_s"),
            F.expr(f"count(*) {late_filter} AS late_gaps"),
            F.expr(
                f"coalesce(sum(gap_ms - {period_ms}) {late_filter}, 0) / 1000D AS lost_s"
            ),
        )
    )


@dataclass(frozen=True)
class _ScheduleResetDetector:
    """Detect schedule resets in samples with strictly increasing *slip* (actual minus ideal scheduled time).

    The state holds the slip and sequence number of the last reset. A sample is a reset if its slip
    exceeds the stored slip by more than the jitter. A flight's first sample counts as reset 0.
    """

    jitter_ms: int
    output_schema = "reset_no BIGINT, ms BIGINT, behind_ms BIGINT"

    def initial(self) -> Numbers:
        return -math.inf, -1

    def summarise(
        self, block_offsets: np.ndarray, times: np.ndarray, slips: np.ndarray
    ) -> list[Numbers]:
        return [
            self._outcomes(slips[start:end].tolist())
            for start, end in pairwise(block_offsets)
        ]

    def _outcomes(self, slips: Numbers) -> Numbers:
        """Return flattened (slip, last reset's slip, reset count) triples, one per possible first reset in the block.

        Slips increase in whole milliseconds, so only the first `jitter_ms + 1` samples are candidates.
        """
        outcomes = {}
        for index in reversed(range(len(slips))):
            next_reset_index = bisect_right(slips, slips[index] + self.jitter_ms, index)
            last_slip, reset_count = outcomes.get(next_reset_index, (slips[index], 0))
            outcomes[index] = last_slip, reset_count + 1
        return [
            value
            for index, slip in enumerate(slips[: self.jitter_ms + 1])
            for value in (slip, *outcomes[index])
        ]

    def advance(self, state: Numbers, summary: Numbers) -> Numbers:
        baseline_slip, reset_no = state
        for slip, last_slip, reset_count in zip(
            summary[0::3], summary[1::3], summary[2::3]
        ):
            if slip > baseline_slip + self.jitter_ms:
                return last_slip, reset_no + reset_count
        return state

    def replay(
        self,
        states: list[Numbers],
        block_offsets: np.ndarray,
        times: np.ndarray,
        slips: np.ndarray,
    ) -> tuple[Numbers, np.ndarray]:
        resets_by_block = [
            np.fromiter(
                self._resets(
                    state, times[start:end].tolist(), slips[start:end].tolist()
                ),
                (float, 3),
            )
            for state, (start, end) in zip(states, pairwise(block_offsets))
        ]
        return [len(resets) for resets in resets_by_block], np.concatenate(
            resets_by_block
        )

    def _resets(
        self, state: Numbers, times: Numbers, slips: Numbers
    ) -> Iterator[tuple]:
        baseline_slip, reset_no = state
        for ms, slip in zip(times, slips):
            if slip > baseline_slip + self.jitter_ms:
                reset_no += 1
                if reset_no:
                    yield reset_no, ms, slip - baseline_slip
                baseline_slip = slip


def schedule_resets(
    archive: DataFrame, period_ms: int = PERIOD_MS, jitter_ms: int = JITTER_MS
) -> DataFrame:
    """Return the samples that reset the schedule by being more than `jitter_ms` late.

    Only a sample whose slip exceeds all previous slips can be a reset. The rest, which make up nearly
    all of a healthy flight, are filtered out before the sequential step.
    """
    samples = build_sample_timeline(archive)
    slips_df = samples.scan(row_no=row_no()).withColumn(
        "slip", F.expr(f"ms - {period_ms} * row_no")
    )
    candidates_df = (
        samples.with_rows(slips_df)
        .scan(worst=previous_max("slip"))
        .filter("worst IS NULL OR slip > worst")
    )
    candidates_df = materialise(candidates_df.select(*samples.block_keys, "ms", "slip"))
    return apply_recurrence(
        samples.with_rows(candidates_df),
        ["ms", "slip"],
        _ScheduleResetDetector(jitter_ms),
    ).selectExpr(
        "flight_id",
        "reset_no",
        "ms / 1000D AS elapsed_s",
        "(ms - behind_ms) / 1000D AS due_s",
        "behind_ms / 1000D AS behind_s",
    )
