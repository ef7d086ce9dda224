"""Counts and sums of grid readings within bounding boxes, using summed-area tables. Shipped to executors.

Each box takes eight lookups regardless of how many points it contains. The prefix sums are integers, so subtraction
is exact and values outside a box cannot affect its sum.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np

from keelmoss.functions.times import DAY_MICROS

# Readings are split into digits of _DIGIT_BITS bits, aligned so that one digit starts at 2**_DIGIT_START.
_DIGIT_BITS, _DIGIT_START = 40, -30

# Maximum table size (latitudes x longitudes x timestamps). The sum of this many digits fits in 63 bits.
_MAX_CELLS = 2**19

# Parallel arrays of latitude, longitude and timestamp in microseconds, with one entry per series or box.
ArraySequence = Sequence[np.ndarray]


def _decompose_floats(values: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Decompose finite floats into integer ``(digits, exponent)`` pairs, as an exact sum of ``digits * 2**exponent``."""
    while values.any():
        top_bit = math.frexp(np.abs(values).max())[1] - 1
        exponent = top_bit - (top_bit - _DIGIT_START) % _DIGIT_BITS
        digits = np.trunc(np.ldexp(values, -exponent))
        yield digits.astype(np.int64), exponent
        values = values - np.ldexp(digits, exponent)


def _query_summed_area_table(
    axes: ArraySequence,
    cells: ArraySequence,
    values: np.ndarray,
    lows: ArraySequence,
    highs: ArraySequence,
) -> ArraySequence:
    """Return the count and sum of ``values`` in each box. ``cells`` holds their indices along the sorted ``axes``."""
    shape = [len(axis) + 1 for axis in axes]
    flat_indices = np.ravel_multi_index([index + 1 for index in cells], shape)
    signed_bounds = [
        ((-1, np.searchsorted(axis, low)), (1, np.searchsorted(axis, high, "right")))
        for axis, low, high in zip(axes, lows, highs)
    ]
    signed_corners = (zip(*corner) for corner in product(*signed_bounds))
    corners = [
        (math.prod(signs), np.ravel_multi_index(indices, shape))
        for signs, indices in signed_corners
    ]

    def sum_per_box(cell_values: np.ndarray | int) -> np.ndarray:
        table = np.zeros(shape, np.int64)
        table.put(flat_indices, cell_values)
        for axis in range(table.ndim):
            table.cumsum(axis, out=table)
        return sum(sign * table.take(corner) for sign, corner in corners)

    sums = np.zeros(len(lows[0]))
    for digits, exponent in _decompose_floats(
        np.where(np.isfinite(values), values, 0.0)
    ):
        sums += np.ldexp(sum_per_box(digits).astype(float), exponent)
    for infinity in (math.inf, -math.inf):
        if (non_finite_mask := (values == infinity) | np.isnan(values)).any():
            sums[sum_per_box(non_finite_mask) > 0] += infinity
    return sum_per_box(1), sums


def compute_box_sums(
    coords: ArraySequence,
    valid_mask: np.ndarray,
    readings: np.ndarray,
    lows: ArraySequence,
    highs: ArraySequence,
) -> ArraySequence:
    """Return the count and sum of the readings in each box, bounded by ``lows`` and ``highs`` inclusive.

    ``readings`` has one row per series and one column per day from the series' start time. Only entries set in
    ``valid_mask`` are included. If the table would be too large, as with scattered points, the series are bisected
    recursively.
    """
    counts = np.zeros(len(lows[0]), np.int64)
    sums = np.zeros(len(lows[0]))
    if not valid_mask.any() or not counts.size:
        return counts, sums
    (lats, lons, start_times), indices = zip(
        *(np.unique(coord, return_inverse=True) for coord in coords)
    )
    overlaps = (
        (lows[0] <= lats[-1])
        & (highs[0] >= lats[0])
        & (lows[1] <= lons[-1])
        & (highs[1] >= lons[0])
    )
    overlaps &= lows[2] <= highs[2]
    bounds = [[bound[overlaps] for bound in side] for side in (lows, highs)]
    sizes = [len(lats), len(lons), len(start_times)]
    n_days = valid_mask.shape[1]
    with np.errstate(invalid="ignore", over="ignore"):
        if math.prod(sizes) * n_days > _MAX_CELLS:
            lower_half = indices[np.argmax(sizes)] < max(sizes) // 2
            for half in (lower_half, ~lower_half):
                half_counts, half_sums = compute_box_sums(
                    [coord[half] for coord in coords],
                    valid_mask[half],
                    readings[half],
                    *bounds,
                )
                counts[overlaps] += half_counts
                sums[overlaps] += half_sums
        else:
            timestamps, time_indices = np.unique(
                start_times[:, None] + np.arange(n_days) * DAY_MICROS,
                return_inverse=True,
            )
            series, day = np.nonzero(valid_mask)
            cells = (
                indices[0][series],
                indices[1][series],
                time_indices.take(indices[2][series] * n_days + day),
            )
            counts[overlaps], sums[overlaps] = _query_summed_area_table(
                (lats, lons, timestamps), cells, readings[valid_mask], *bounds
            )
    return counts, sums
