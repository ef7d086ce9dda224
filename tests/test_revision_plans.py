"""Shuffle behaviour when revising voyages."""

from keelmoss.operators.voyages import port_visits, compute_revised_voyage_changes
from tests.builders import (
    make_event,
    make_events_df,
    july_timestamp,
    get_physical_plan,
    values,
)


def test_voyage_inserts_and_deletes_are_netted_in_one_shuffle(spark):
    visit_batches = (
        [
            make_event("port_visit", july_timestamp(day), july_timestamp(day))
            for day in days
        ]
        for days in ((1, 9), (3,), (4,))
    )
    changes_df = compute_revised_voyage_changes(
        *(port_visits(make_events_df(spark, batch)) for batch in visit_batches)
    )
    assert (
        get_physical_plan(changes_df).count("Exchange hashpartitioning(vessel_id") == 1
    )
    assert get_physical_plan(changes_df).count("partial_sum(n_change") == 1
    assert values(changes_df, "days_at_sea", "n_change") == [
        (2, -1),
        (3, 1),
        (5, 1),
        (6, -1),
    ]
