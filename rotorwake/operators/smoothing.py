"""A Kalman filter for height that gives exact results across block boundaries."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorwake.functions.readings import fast_round, valid_distance_or_null
from rotorwake.operators.recurrence import Numbers, apply_recurrence
from rotorwake.operators.samples import build_sample_timeline


def _combine_filter_elements(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Combine the filter elements of two consecutive sample ranges.

    An element describes the filter output conditional on the true height z at the start of its range:
    an estimate of `weight` * z + `intercept` with `variance`. The range's readings also give z a
    likelihood of exp(`information` * z - `precision` * z^2 / 2).
    """
    weight, intercept, variance, information, precision = earlier
    (
        later_weight,
        later_intercept,
        later_variance,
        later_information,
        later_precision,
    ) = later
    damping = 1 / (1 + variance * later_precision)
    return np.array(
        [
            later_weight * damping * weight,
            later_weight * damping * (intercept + variance * later_information)
            + later_intercept,
            later_weight**2 * damping * variance + later_variance,
            weight * damping * (later_information - later_precision * intercept)
            + information,
            weight**2 * damping * later_precision + precision,
        ]
    )


@dataclass(frozen=True)
class _HeightKalmanFilter:
    """Models height as a random walk with measurement noise. The state is (time, estimate, variance).

    Filtering is a prefix scan over filter elements, as in Särkkä and García-Fernández, "Temporal Parallelization
    of Bayesian Smoothers" (2021). The variance is infinite until the first reading.
    """

    drift: float  # process noise variance per second
    noise: float  # measurement noise variance
    output_schema = "elapsed_s DOUBLE, smooth_cm DOUBLE, variance_cm2 DOUBLE"

    def initial(self) -> Numbers:
        return 0.0, 0.0, math.inf

    def _effects(
        self, offsets: np.ndarray, times: np.ndarray, heights: np.ndarray
    ) -> np.ndarray:
        """Compute each sample's cumulative filter element within its block, doubling the stride at each step."""
        index_in_block = np.arange(len(times)) - np.repeat(
            offsets[:-1], np.diff(offsets)
        )
        process_var = np.where(
            index_in_block > 0, self.drift * np.diff(times, prepend=0) / 1000, 0
        )
        precision = np.where(np.isnan(heights), 0, 1 / (process_var + self.noise))
        weight = np.where(precision > 0, self.noise * precision, 1)
        information = np.nan_to_num(heights) * precision
        elements = np.array(
            [
                weight,
                process_var * information,
                process_var * weight,
                information,
                precision,
            ]
        )
        stride = 1
        while len(indices := np.flatnonzero(index_in_block >= stride)):
            elements[:, indices] = _combine_filter_elements(
                elements[:, indices - stride], elements[:, indices]
            )
            stride *= 2
        return elements

    def _apply(
        self, state: np.ndarray, first_ms: np.ndarray, element: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimate and variance after a sample range starting at `first_ms`, given its initial `state`."""
        ms, estimate, variance = state
        weight, intercept, element_variance, information, precision = element
        prior_precision = 1 / (variance + self.drift * (first_ms - ms) / 1000)
        has_estimate = prior_precision + precision > 0
        start_variance = 1 / np.where(has_estimate, prior_precision + precision, 1)
        start_mean = start_variance * (prior_precision * estimate + information)
        return weight * start_mean + intercept, np.where(
            has_estimate, weight**2 * start_variance + element_variance, math.inf
        )

    def summarise(
        self, offsets: np.ndarray, times: np.ndarray, _: np.ndarray, heights: np.ndarray
    ) -> list[Numbers]:
        last_indices = offsets[1:] - 1
        return np.vstack(
            [
                times[offsets[:-1]],
                times[last_indices],
                self._effects(offsets, times, heights)[:, last_indices],
            ]
        ).T.tolist()

    def advance(self, state: Numbers, summary: Numbers) -> Numbers:
        first_ms, last_ms, *element = summary
        return last_ms, *map(
            float, self._apply(np.array(state), first_ms, np.array(element))
        )

    def replay(
        self,
        states: list[Numbers],
        offsets: np.ndarray,
        times: np.ndarray,
        elapsed: np.ndarray,
        heights: np.ndarray,
    ) -> tuple[Numbers, np.ndarray]:
        block_sizes = np.diff(offsets)
        initial_states = np.repeat(states, block_sizes, axis=0).T
        first_ms = np.repeat(times[offsets[:-1]], block_sizes)
        estimate, variance = self._apply(
            initial_states, first_ms, self._effects(offsets, times, heights)
        )
        return (
            block_sizes,
            np.vstack(
                [elapsed, np.where(variance < math.inf, [estimate, variance], math.nan)]
            ).T,
        )


def smooth_height(
    archive: DataFrame, drift_cm2_per_s: float = 100.0, noise_cm2: float = 25.0
) -> DataFrame:
    """Return the filtered height and variance for each sample, or null before a flight's first valid height.

    For sentinel values and failed reads, the estimate is carried forward while its variance grows.
    """
    samples = build_sample_timeline(archive, height=valid_distance_or_null("height_cm"))
    estimates = apply_recurrence(
        samples,
        ["ms", "elapsed_s", "height"],
        _HeightKalmanFilter(drift_cm2_per_s, noise_cm2),
    )
    return estimates.withColumns(
        {name: fast_round(F.col(name), 6) for name in ("smooth_cm", "variance_cm2")}
    )
