import pytest

from keelmoss import schemas
from keelmoss.operators.voyages import attach_voyage_ids, derive_voyages
from tests.builders import (
    NAN,
    collect_row_counts,
    configured,
    make_event,
    make_events_df,
    july_timestamp,
    values,
)


def make_port_visit(port, start_day, end_day, **overrides):
    """Build a port visit between midnights on the given July days; a day of ``None`` gives a null timestamp."""
    return make_event(
        "port_visit",
        start_day and july_timestamp(start_day),
        end_day and july_timestamp(end_day),
        eez=port,
        **overrides
    )


CASES = {
    "three visits": (
        [
            make_port_visit("a", 1, 3),
            make_port_visit("b", 10, 12),
            make_port_visit("c", 20, 22),
        ],
        [("a", "b", 7), ("b", "c", 8)],
    ),
    "any input order": (
        [
            make_port_visit("c", 20, 22),
            make_port_visit("a", 1, 3),
            make_port_visit("b", 10, 12),
        ],
        [("a", "b", 7), ("b", "c", 8)],
    ),
    "two vessels": (
        [
            make_port_visit("d", 5, 7, vessel_id="V2"),
            make_port_visit("a", 1, 3),
            make_port_visit("b", 10, 12),
            make_port_visit("e", 15, 18, vessel_id="V2"),
        ],
        [("a", "b", 7), ("d", "e", 8)],
    ),
    "one visit": ([make_port_visit("a", 1, 3)], []),
    "no visits": ([], []),
    "other events": (
        [
            make_port_visit("a", 1, 3),
            make_event("loitering", july_timestamp(4), july_timestamp(5)),
            make_port_visit("b", 10, 12),
        ],
        [("a", "b", 7)],
    ),
    "other spellings": (
        [
            make_port_visit("a", 1, 3),
            make_event("PORT_VISIT", july_timestamp(10), july_timestamp(12)),
        ],
        [],
    ),
    "no vessel": (
        [
            make_port_visit("a", 1, 3, vessel_id=None),
            make_port_visit("b", 10, 12, vessel_id=None),
        ],
        [],
    ),
    "nested visit": (
        [
            make_port_visit("a", 1, 10),
            make_port_visit("b", 5, 8),
            make_port_visit("c", 20, 22),
        ],
        [("b", "c", 12)],
    ),
    "touching visits": ([make_port_visit("a", 1, 3), make_port_visit("b", 3, 4)], []),
    "a minute at sea": (
        [make_port_visit("a", 1, 3), make_port_visit("b", 3 + 1 / 1440, 4)],
        [("a", "b", 0)],
    ),
    "unknown end": (
        [make_port_visit("a", 1, None), make_port_visit("b", 10, 12)],
        [("a", "b", None)],
    ),
    "unknown start comes last": (
        [make_port_visit("b", None, 2), make_port_visit("a", 5, 6)],
        [("a", "b", None)],
    ),
    "equal starts go by id": (
        [
            make_port_visit("b", 1, 2, event_id="2"),
            make_port_visit("a", 1, 3, event_id="1"),
            make_port_visit("c", 5, 6),
        ],
        [("b", "c", 3)],
    ),
    "copies that end before they start": (
        [make_port_visit("a", 5, 4)] * 3,
        [("a", "a", 1)] * 2,
    ),
}


@pytest.mark.parametrize("visits, expected", CASES.values(), ids=CASES)
def test_derives_voyages_between_port_visits(spark, visits, expected):
    voyages = derive_voyages(make_events_df(spark, visits))
    assert voyages.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schemas.VOYAGES_SCHEMA
    ]
    expected_with_ids = [
        (voyage_id, *voyage) for voyage_id, voyage in enumerate(expected, start=1)
    ]
    assert (
        values(voyages, "voyage_id", "from_eez", "to_eez", "days_at_sea")
        == expected_with_ids
    )


def test_voyage_spans_visit_end_to_next_visit_start(spark):
    visits = [
        make_port_visit("a", 1, 3, lat=51.9, lon=4.5),
        make_port_visit("b", 10.125, 12, lat=NAN, lon=9.9),
    ]
    expected = (
        1,
        "V1",
        july_timestamp(3),
        july_timestamp(10, 3),
        7.12,
        51.9,
        4.5,
        None,
        9.9,
        "a",
        "b",
    )
    assert values(derive_voyages(make_events_df(spark, visits))) == [expected]


def test_voyages_and_ids_do_not_depend_on_partitioning(spark, awkward_fleet):
    with configured(spark, {"spark.sql.shuffle.partitions": "1"}):
        single_partition_result = collect_row_counts(
            derive_voyages(awkward_fleet.events)
        )
    for num_partitions in ("3", "8"):
        with configured(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            assert (
                collect_row_counts(derive_voyages(awkward_fleet.events.repartition(5)))
                == single_partition_result
            )


def test_attach_voyage_ids_joins_on_vessel_and_departure(spark):
    visits = [
        make_port_visit("a", 1, None),
        make_port_visit("b", 3, 2),
        make_port_visit("c", 4, 2),
        make_port_visit("d", 6, 7),
    ]
    voyages = derive_voyages(make_events_df(spark, visits))
    joined = attach_voyage_ids(voyages.drop("voyage_id"), voyages)
    assert values(joined, "to_eez", "voyage_id") == [
        ("b", None),
        ("c", 2),
        ("c", 3),
        ("d", 2),
        ("d", 3),
    ]
