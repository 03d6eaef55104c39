"""A learned index mapping ranks to the values of an increasing sequence (Boffa, Ferragina and Vinciguerra, 2021)."""

from __future__ import annotations

import numpy as np

from offerlake.llm.arrays import sizes_to_offsets, sizes_to_run_ids, concat_ranges

MAX_ERROR = 127

_MAX_SEGMENT_LENGTH = 1 << 10
_SLOPE_BITS = 20


class RankIndex:
    """A piecewise linear model that predicts values from ranks within ``error``, plus a one-byte residual per value.

    Each segment interpolates between its first value and that of the next segment. A segment whose maximum
    error exceeds ``error`` is split in half and refitted, down to a single value in the worst case. Slopes are
    fixed-point integers, so predictions are deterministic. The original values are not stored.
    """

    def __init__(self, values: np.ndarray, error: int = MAX_ERROR) -> None:
        if not 0 <= error <= MAX_ERROR:
            raise ValueError(f"a residual holds errors of 0 to {MAX_ERROR}")
        self.residuals = np.zeros(len(values), np.int8)
        starts = np.arange(0, len(values), _MAX_SEGMENT_LENGTH)
        sizes = np.diff(starts, append=len(values))
        fitted_segments = [np.zeros((3, 0), np.int64)]
        while len(starts):
            deltas = (
                values[np.minimum(starts + sizes, len(values) - 1)] - values[starts]
            )
            segments = np.stack(
                [starts, values[starts], (deltas << _SLOPE_BITS) // sizes]
            )
            ranks = concat_ranges(starts, sizes)
            residuals = values[ranks] - _predict_values(
                segments[:, sizes_to_run_ids(sizes)], ranks
            )
            # Residuals that overflow int8 are overwritten when their segments are refitted.
            self.residuals[ranks] = residuals.astype(np.int8)
            within_error = (
                np.maximum.reduceat(np.abs(residuals), sizes_to_offsets(sizes)[:-1])
                <= error
            )
            fitted_segments.append(segments[:, within_error])
            starts = starts[~within_error]
            sizes = sizes[~within_error]
            starts = np.append(starts, starts + sizes // 2)
            sizes = np.append(sizes // 2, sizes - sizes // 2)
        segments = np.hstack(fitted_segments)
        self.segments = segments[:, np.argsort(segments[0])]

    def predict(self, ranks: np.ndarray) -> np.ndarray:
        """Return the approximate values at ``ranks``, each within the error bound."""
        return _predict_values(
            self.segments[:, np.searchsorted(self.segments[0], ranks, "right") - 1],
            ranks,
        )

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        """Return the exact values at ``ranks``."""
        return self.predict(ranks) + self.residuals[ranks]


def _predict_values(segments: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    start_rank, intercept, slope = segments
    return intercept + ((ranks - start_rank) * slope >> _SLOPE_BITS)
