"""Filtering a history to the rows adjacent to a change."""

from keelmoss.operators.ordered import find_adjacent_rows
from tests.builders import values


def test_keeps_only_adjacent_rows_and_slice_boundary_rows(spark):
    changed_ids = range(101, 2000, 200)
    changes_df = spark.range(changed_ids.start, changed_ids.stop, changed_ids.step)
    actual_ids = {
        row_id
        for (row_id,) in values(
            find_adjacent_rows(spark.range(0, 2000, 2), changes_df, ["id"])
        )
    }
    adjacent_ids = {row_id + offset for row_id in changed_ids for offset in (-1, 1)}
    assert adjacent_ids <= actual_ids and len(actual_ids) <= len(adjacent_ids) + 2 * 8
