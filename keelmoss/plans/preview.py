"""Dry run of merging a download into a warehouse, without modifying any of its tables.

A merge overwrites events permanently, and one incorrect visit can change every score in the fleet. A preview starts
from the rows that actually differ, and derives and samples voyages only for the affected vessels.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelmoss import schemas
from keelmoss.operators.events import get_latest_entries
from keelmoss.operators.joins import split_by_possible_match
from keelmoss.operators.ordered import find_adjacent_rows
from keelmoss.operators.scoring import select_scoring_events
from keelmoss.operators.voyages import (
    VISIT_ORDER,
    port_visits,
    compute_revised_voyage_changes,
)
from keelmoss.plans import stages, updates, upkeep
from keelmoss.plans.fleet import Fleet
from keelmoss.settings import DEFAULT_SETTINGS, Settings
from keelmoss.sources.changes import N_CHANGE_COLUMN
from keelmoss.sources.inputs import InputTables
from keelmoss.sources.scratch import materialise_columnar
from keelmoss.sources.warehouse import Warehouse


def _count_changes_per_vessel(changes: DataFrame, entity: str) -> DataFrame:
    n_added, n_withdrawn = (
        F.sum(F.greatest(sign * F.col(N_CHANGE_COLUMN), F.lit(0))) for sign in (1, -1)
    )
    return changes.groupBy("vessel_id").agg(
        n_added.alias(f"n_{entity}_added"), n_withdrawn.alias(f"n_{entity}_withdrawn")
    )


class MergePreview:
    """Dry run of :func:`upkeep.refresh_from_download` with the same arguments. Properties are computed lazily.

    Vessels unaffected by the download reuse their stored signals, so those signals must be up to date.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        download: InputTables,
        cells: stages.Grids,
        settings: Settings | None = None,
    ) -> None:
        self._warehouse = warehouse
        self._download = download
        self._cells = cells
        # Only call follow() if an analysis window is already stored; otherwise it would persist this job's window.
        self._settings = (
            warehouse.window.follow(settings)
            if warehouse.window.describe()
            else settings or DEFAULT_SETTINGS
        )

    @cached_property
    def _vessels(self) -> DataFrame:
        incoming = upkeep.drop_excluded_vessels(
            self._warehouse, Fleet(self._download, self._settings).fresh_vessels
        )
        return materialise_columnar(incoming.select(*schemas.VESSELS_SCHEMA.names))

    @cached_property
    def _events(self) -> DataFrame:
        entries = stages.extract_valid_entries(
            self._download.read("event_pages"), self._vessels, self._settings
        )
        return materialise_columnar(get_latest_entries(entries))

    @cached_property
    def vessel_changes(self) -> DataFrame:
        """The ``vessels`` rows that would be inserted or retracted."""
        return materialise_columnar(
            self._warehouse.keyed("vessels").changes_by(self._vessels)
        )

    @cached_property
    def event_changes(self) -> DataFrame:
        """The ``events`` rows that would be inserted or retracted. An update is one retraction plus one insert."""
        return materialise_columnar(
            self._warehouse.keyed("events").changes_by(self._events)
        )

    @cached_property
    def _reworked(self) -> DataFrame:
        """The ids of vessels whose record or events would change."""
        changed_ids = self.vessel_changes.select("vessel_id").union(
            self.event_changes.select("vessel_id")
        )
        return materialise_columnar(changed_ids.distinct())

    @cached_property
    def _history(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The scoring events of the affected vessels, split into unchanged, retracted and inserted.

        Unchanged events are not materialised and may include other vessels' events, which do not affect the result.
        """
        changed_ids = materialise_columnar(
            self.event_changes.select("event_id").distinct()
        )
        events_table = self._warehouse.keyed("events")
        unchanged, _ = split_by_possible_match(
            select_scoring_events(events_table.joined(changed_ids, "left_anti")),
            "vessel_id",
            self._reworked,
        )
        retracted = events_table.joined(changed_ids, "left_semi")
        inserted = self._events.join(changed_ids, "event_id", "left_semi")
        return (
            unchanged,
            materialise_columnar(select_scoring_events(retracted)),
            materialise_columnar(select_scoring_events(inserted)),
        )

    @cached_property
    def voyage_changes(self) -> DataFrame:
        """The voyages that would be inserted or retracted, without their ids."""
        unchanged, retracted, inserted = map(port_visits, self._history)
        adjacent_visits = find_adjacent_rows(
            unchanged, retracted.union(inserted), VISIT_ORDER
        )
        return materialise_columnar(
            compute_revised_voyage_changes(adjacent_visits, retracted, inserted)
        )

    def _fleet(self) -> DataFrame:
        unmatched_vessels = self._warehouse.read("vessels").join(
            self._vessels, "vessel_id", "left_anti"
        )
        return unmatched_vessels.unionByName(self._vessels)

    @cached_property
    def scores(self) -> DataFrame:
        """The scores table as it would be after the merge."""
        unchanged, _, inserted = self._history
        affected_vessels = self._fleet().join(self._reworked, "vessel_id", "left_semi")
        stored_scores = self._warehouse.read("vessel_scores")
        ocean = stages.build_scratch_ocean(self._cells, self._settings)
        return updates.recompute_scores(
            stored_scores,
            affected_vessels,
            unchanged.unionByName(inserted),
            ocean,
            self._settings,
        )

    def by_vessel(self) -> DataFrame:
        """Return event and voyage change counts and the previous and new score for each vessel in the merged fleet."""
        score_columns = ("vessel_id", "fouling_exposure_score", "risk_category")
        stored_scores = self._warehouse.read("vessel_scores").select(*score_columns)
        return (
            self._fleet()
            .select("vessel_id")
            .join(
                _count_changes_per_vessel(self.event_changes, "events"),
                "vessel_id",
                "left",
            )
            .join(
                _count_changes_per_vessel(self.voyage_changes, "voyages"),
                "vessel_id",
                "left",
            )
            .fillna(0)
            .join(
                stored_scores.toDF("vessel_id", "previous_score", "previous_category"),
                "vessel_id",
                "left",
            )
            .join(self.scores.select(*score_columns), "vessel_id", "left")
        )
