"""Sea route pathfinding on a one-degree grid. Imports only the standard library because it is shipped to executors."""

import heapq
import math
from collections import deque
from collections.abc import Sequence, Set
from itertools import pairwise, product

GridCell = tuple[int, int]

# Lookup tables for the cosine of each grid row's centre latitude and the haversine of each whole degree.
_ROW_COSINES = {row: math.cos(math.radians(row + 0.5)) for row in range(-90, 90)}
_HAVERSINES = [math.sin(math.radians(degrees) / 2) ** 2 for degrees in range(360)]


def arc(one: GridCell, other: GridCell) -> float:
    """Return the angular distance between two cell centres, in radians."""
    hav_lat = _HAVERSINES[abs(other[0] - one[0])]
    hav_lon = _HAVERSINES[abs(other[1] - one[1])]
    return 2 * math.asin(
        math.sqrt(
            min(1.0, hav_lat + _ROW_COSINES[one[0]] * _ROW_COSINES[other[0]] * hav_lon)
        )
    )


# Moves available from a cell in each row, as (neighbour row, column offset, angular distance).
_MOVES = {
    row: [
        (row + d_row, d_col, arc((row, 0), (row + d_row, d_col)))
        for d_row, d_col in product((-1, 0, 1), repeat=2)
        if (d_row or d_col) and row + d_row in _ROW_COSINES
    ]
    for row in _ROW_COSINES
}


def _neighbours(cell: GridCell) -> list[tuple[GridCell, float]]:
    return [
        ((row, (cell[1] + d_col + 180) % 360 - 180), length)
        for row, d_col, length in _MOVES[cell[0]]
    ]


def _cell_id(cell: GridCell) -> int:
    """Return the cell's row-major ID, which preserves (row, column) sort order."""
    return (cell[0] + 90) * 360 + cell[1] + 180


def encode_moves(path: Sequence[GridCell]) -> bytes:
    """Encode each move of a path as one byte: 3 * (row offset + 1) + (column offset + 1)."""
    return bytes(
        3 * (dst[0] - src[0] + 1) + (dst[1] - src[1] + 1) % 360
        for src, dst in pairwise(path)
    )


class NavigationGrid:
    """An 8-connected global grid with a land mask. Paths can wrap across the antimeridian."""

    def __init__(self, land: Set[GridCell]) -> None:
        self._land = land
        least_land_row = min(
            _ROW_COSINES,
            key=lambda row: sum((row, column) in land for column in range(-180, 180)),
        )
        open_sea_cell = min(
            ((least_land_row, column) for column in range(-180, 180)),
            key=land.__contains__,
        )
        self._depths = [
            depth for _, depth in sorted(self._land_to_cross(open_sea_cell).items())
        ]
        self._exits: dict[int, list[tuple[int, bool, float]]] = {}

    def _land_to_cross(self, origin: GridCell) -> dict[GridCell, int]:
        """Return the minimum number of land cells entered to reach each cell from ``origin``, using 0-1 BFS."""
        depths, queue = {origin: 0}, deque([origin])
        while queue:
            current = queue.popleft()
            for neighbour, _ in _neighbours(current):
                if neighbour not in depths:
                    depths[neighbour] = depths[current] + (neighbour in self._land)
                    (queue.append if neighbour in self._land else queue.appendleft)(
                        neighbour
                    )
        return depths

    def _find_exits(self, number: int) -> list[tuple[int, bool, float]]:
        """Compute and cache the adjacency list of a cell ID, as (neighbour ID, is land, distance) tuples."""
        neighbours = _neighbours((number // 360 - 90, number % 360 - 180))
        self._exits[number] = [
            (_cell_id(cell), cell in self._land, length) for cell, length in neighbours
        ]
        return self._exits[number]

    def path(self, start: GridCell, goal: GridCell) -> list[GridCell]:
        """Find the path from ``start`` to ``goal`` that crosses the fewest land cells, breaking ties by distance.

        Uses A* with two admissible heuristics: the great-circle distance to the goal for the remaining distance, and
        the difference in inland depth for the remaining land cells. Without the latter, a search for an inland port
        would expand every sea cell first.
        """
        start_id = _cell_id(start)
        goal_id = _cell_id(goal)
        depths = self._depths
        adjacency = self._exits
        goal_depth = depths[goal_id]
        goal_is_land = goal in self._land
        goal_cos_lat = _ROW_COSINES[goal[0]]
        goal_row, goal_column = divmod(goal_id, 360)
        asin = math.asin
        sqrt = math.sqrt
        push = heapq.heappush
        pop = heapq.heappop
        # State of each discovered cell: [land cost, distance, predecessor, land heuristic, distance heuristic].
        states = {start_id: [0, 0.0, None, 0, 0.0]}
        frontier = [(0, 0.0, 0, 0.0, start_id)]
        while frontier[0][4] != goal_id:
            _, _, land_cost, distance, current = pop(frontier)
            best = states[current]
            if distance != best[1] or land_cost != best[0]:
                continue
            for neighbour, is_land, length in adjacency.get(
                current
            ) or self._find_exits(current):
                new_land_cost = land_cost + is_land
                new_distance = distance + length
                best = states.get(neighbour)
                if best is None:
                    # arc() is inlined because the call overhead would cost as much as the rest of the step.
                    row = neighbour // 360
                    lon_term = (
                        _ROW_COSINES[row - 90]
                        * goal_cos_lat
                        * _HAVERSINES[abs(goal_column - neighbour % 360)]
                    )
                    haversine = _HAVERSINES[abs(goal_row - row)] + lon_term
                    distance_heuristic = (
                        2 * asin(sqrt(haversine)) if haversine < 1.0 else math.pi
                    )
                    land_heuristic = goal_depth - depths[neighbour]
                    if land_heuristic <= 0:
                        land_heuristic = goal_is_land and neighbour != goal_id
                    states[neighbour] = [
                        new_land_cost,
                        new_distance,
                        current,
                        land_heuristic,
                        distance_heuristic,
                    ]
                    push(
                        frontier,
                        (
                            new_land_cost + land_heuristic,
                            new_distance + distance_heuristic,
                            new_land_cost,
                            new_distance,
                            neighbour,
                        ),
                    )
                elif (
                    new_distance < best[1]
                    if new_land_cost == best[0]
                    else new_land_cost < best[0]
                ):
                    best[0], best[1], best[2] = new_land_cost, new_distance, current
                    push(
                        frontier,
                        (
                            new_land_cost + best[3],
                            new_distance + best[4],
                            new_land_cost,
                            new_distance,
                            neighbour,
                        ),
                    )
        cell_ids = [goal_id]
        while cell_ids[-1] != start_id:
            cell_ids.append(states[cell_ids[-1]][2])
        return [
            (cell_id // 360 - 90, cell_id % 360 - 180) for cell_id in reversed(cell_ids)
        ]
