"""Temporal and spatial gap filling for ocean grids."""

import random
from itertools import product
from statistics import mean

import pytest

from keelmoss import schemas
from keelmoss.analytics import ocean_maps
from keelmoss.operators.grids import to_long_format
from tests.builders import NAN, make_df, july_timestamp, values


def make_sst_cells_df(spark, rows):
    return to_long_format(
        make_df(spark, schemas.INPUT_SCHEMAS["sst_cells"], rows), schemas.SST
    )


def test_interpolates_only_short_gaps_between_observations(spark):
    readings = {1: None, 2: 1.0, 3: NAN, 5: 4.0, 6: 0.0, 15: 9.0, 16: None}
    interpolated_df = ocean_maps.interpolate_gaps(
        make_sst_cells_df(
            spark,
            [
                (july_timestamp(day), 0, 0, 0.0, 0.0, value)
                for day, value in readings.items()
            ],
        )
    )
    assert values(interpolated_df, "obs_date", "filled", "gap_days") == [
        (july_timestamp(3).date(), 2, 2),
        (july_timestamp(4).date(), 3, 2),
    ]


def test_fill_masked_cells_matches_reference(spark):
    rng = random.Random(4)
    cells = [
        cell
        for cell in product(
            [july_timestamp(1), july_timestamp(2), july_timestamp(3)],
            range(0, 200, 20),
            range(0, 160, 20),
        )
        if rng.random() < 0.6
    ]
    known_values = {
        cell: rng.uniform(270, 300)
        for cell in cells
        if cell[0] != july_timestamp(3) and rng.random() < 0.08
    }
    cells_df = make_sst_cells_df(
        spark,
        [
            (*cell, 0.0, 0.0, known_values.get(cell, rng.choice([None, NAN])))
            for cell in cells
        ],
    )

    expected = {cell: (None, None) for cell in cells if cell not in known_values}
    for step in range(1, len(cells)):
        previous_values = dict(known_values)
        for day, row, column in expected.keys() - previous_values.keys():
            neighbours = product(
                [day], (row - 20, row, row + 20), (column - 20, column, column + 20)
            )
            if neighbour_values := [
                previous_values[cell] for cell in neighbours if cell in previous_values
            ]:
                known_values[day, row, column] = mean(neighbour_values)
                expected[day, row, column] = (
                    pytest.approx(mean(neighbour_values)),
                    step,
                )
    assert values(ocean_maps.fill_masked_cells(cells_df, 20)) == [
        (*cell, *expected[cell]) for cell in sorted(expected)
    ]
