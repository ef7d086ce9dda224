"""Tests for long-running streams, which compact small loads and update reports from change logs."""

import math
import random
from datetime import date

import pytest

from keelmoss import cli
from keelmoss.analytics.reports import days_at_sea_summary
from keelmoss.operators.voyages import derive_voyages
from keelmoss.schemas import LONG, TEXT, struct_of
from keelmoss.sources import changes
from keelmoss.sources.tables import Table
from keelmoss.streaming import traffic, voyages
from tests.builders import make_event, make_events_df, july_timestamp, values
from tests.test_change_logs import maintain_scores

NAME = struct_of(name=TEXT)
NAME_CHANGES = "name string, n_change long, month date"


def count_loads(table):
    return len({path.partition("/")[0] for path in table.paths()})


def test_traffic_reports_exclude_retracted_voyage(spark, warehouse, deliver):
    def make_port_visit(day, eez, vessel_id="V1"):
        return make_event(
            "port_visit",
            july_timestamp(day),
            july_timestamp(day),
            vessel_id=vessel_id,
            eez=eez,
        )

    traffic.update_route_counts(warehouse)
    assert values(
        traffic.voyage_summary(warehouse), "n_rows", "n_vessels", "median_days"
    ) == [(0, 0, None)]

    initial_events = [
        make_port_visit(1, "A"),
        make_port_visit(21, "B"),
        make_port_visit(1, "A", "V2"),
        make_port_visit(3, None, "V2"),
        make_port_visit(4, "B", "V2"),
    ]
    voyages.maintain_voyages(deliver(initial_events), warehouse).awaitTermination()
    traffic.update_route_counts(warehouse)
    assert ("A", "B", 1, 1, 20.0, 20.0) in values(traffic.route_traffic(warehouse))

    late_events = [make_port_visit(6, None)]
    voyages.maintain_voyages(deliver(late_events), warehouse).awaitTermination()
    cli.main(["traffic", "--warehouse", warehouse.root])
    routes_df, summary_df = (
        warehouse.table(f"traffic/{name}").read()
        for name in ("route_traffic", "voyage_summary")
    )
    assert values(routes_df) == [
        (None, "B", 2, 2, 16.0, 8.0),
        ("A", None, 2, 2, 7.0, 3.5),
    ]
    assert values(summary_df) == values(
        days_at_sea_summary(
            derive_voyages(make_events_df(spark, initial_events + late_events))
        )
    )
