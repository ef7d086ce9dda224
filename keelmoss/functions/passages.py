"""Vectorised operations on voyage legs: range joins to position reports, and path tracing through grid cells.

This module is shipped to executors.
"""

from collections.abc import Iterator

import numpy as np

from keelmoss.functions.sea_paths import arc

_PAIR_BATCH_SIZE = 500_000

# Angular distance of a move, indexed by source row, row offset and column change (none, adjacent or wraparound).
_ARC_LENGTHS = np.array(
    [
        [
            [
                arc((row, 0), (min(max(row + d_row, -90), 89), d_col))
                for d_col in (0, 1, 359)
            ]
            for d_row in (-1, 0, 1)
        ]
        for row in range(-90, 90)
    ]
)


def iter_range_join_pairs(
    join_keys: np.ndarray, times: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (interval indices, point indices) where the keys match and ``start < time < end``.

    ``join_keys`` holds the integer key of each point, followed by that of each interval. Yields at least one batch.
    """
    n_points, n_intervals = len(times), len(starts)
    # At equal timestamps, sort interval ends before points and interval starts after, so both bounds are exclusive.
    tie_breakers = np.repeat([0, 1, -1], [n_points, n_intervals, n_intervals])
    order = np.lexsort(
        (
            tie_breakers,
            np.concatenate([times, starts, ends]),
            np.concatenate([join_keys, join_keys[n_points:]]),
        )
    )
    running_counts = np.empty_like(order)
    point_indices = order[order < n_points]
    running_counts[order] = np.cumsum(order < n_points)
    start_offsets, end_offsets = running_counts[n_points:].reshape(2, n_intervals)
    match_counts = np.maximum(end_offsets - start_offsets, 0)
    pair_ends = np.cumsum(match_counts)
    n_pairs = match_counts.sum()
    for batch_start in range(0, max(n_pairs, 1), _PAIR_BATCH_SIZE):
        pair_indices = np.arange(
            batch_start, min(batch_start + _PAIR_BATCH_SIZE, n_pairs)
        )
        interval_indices = np.searchsorted(pair_ends, pair_indices, "right")
        yield interval_indices, point_indices[
            end_offsets[interval_indices] - (pair_ends[interval_indices] - pair_indices)
        ]


def chord_distances(
    from_lat: np.ndarray, from_lon: np.ndarray, to_lat: np.ndarray, to_lon: np.ndarray
) -> np.ndarray:
    """Return chord distances on the unit sphere, which are lower bounds on the great-circle distances."""
    hav_lat, hav_lon = (
        np.sin(np.radians(delta) / 2) ** 2
        for delta in (to_lat - from_lat, to_lon - from_lon)
    )
    return 2 * np.sqrt(
        hav_lat + np.cos(np.radians(from_lat)) * np.cos(np.radians(to_lat)) * hav_lon
    )


def trace_paths(
    rows: np.ndarray, columns: np.ndarray, paths: list[bytes]
) -> tuple[np.ndarray, ...]:
    """Decode each path's moves from its start cell. Every path must contain at least one move.

    Returns arrays with one entry per move: path index, position within the path, destination row and column,
    cumulative angular distance, and the path's total angular distance.
    """
    lengths = np.fromiter(map(len, paths), np.int64)
    path_ids = np.repeat(np.arange(len(paths)), lengths)
    offsets = np.cumsum(lengths) - lengths
    d_row, d_col = (
        part - 1 for part in np.divmod(np.frombuffer(b"".join(paths), np.int8), 3)
    )

    def accumulate_deltas(origins: np.ndarray, deltas: np.ndarray) -> np.ndarray:
        running_total = np.cumsum(deltas, dtype=np.int64)
        return (
            running_total
            + (origins - running_total[offsets] + deltas[offsets])[path_ids]
        )

    row = accumulate_deltas(rows, d_row)
    column = (accumulate_deltas(columns, d_col) + 180) % 360 - 180
    wraps = (column - d_col < -180) | (column - d_col > 179)
    distances = _ARC_LENGTHS[row - d_row + 90, d_row + 1, np.abs(d_col) + wraps]
    cursors = offsets
    last_indices = offsets + lengths - 1
    while (has_next := cursors < last_indices).any():
        cursors = cursors[has_next] + 1
        last_indices = last_indices[has_next]
        distances[cursors] += distances[cursors - 1]
    return (
        path_ids,
        np.arange(len(path_ids)) - offsets[path_ids],
        row,
        column,
        distances,
        distances[offsets + lengths - 1][path_ids],
    )
