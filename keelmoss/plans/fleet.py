"""The fleet's derived tables, computed on demand from the inputs without storing them."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from keelmoss import schemas
from keelmoss.operators import grids, sampling, scoring
from keelmoss.operators.events import flatten_events
from keelmoss.operators.ocean import OceanGrid
from keelmoss.operators.vessels import (
    flag_usable,
    flatten_vessels,
    select_fleet,
    get_usable_vessel_ids,
)
from keelmoss.operators.voyages import derive_voyages
from keelmoss.session import run_concurrently
from keelmoss.settings import DEFAULT_SETTINGS, Settings
from keelmoss.sources.inputs import InputTables
from keelmoss.sources.pages import explode_page_entries
from keelmoss.sources.scratch import materialise


class Fleet:
    """Derived fleet tables. Each property is computed on first access from only the inputs it needs, then cached."""

    def __init__(
        self, inputs: InputTables, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self.inputs = inputs
        self.settings = settings

    @classmethod
    def at(cls, spark: SparkSession, data_dir: str) -> "Fleet":
        """Create a fleet from the Parquet inputs in ``data_dir``, using the default settings."""
        return cls(InputTables(spark, data_dir))

    def with_events(self, events: DataFrame) -> "Fleet":
        """Return a new fleet with the given events, reusing this fleet's vessels and ocean grid."""
        fleet = Fleet(self.inputs, self.settings)
        fleet.vessels, fleet.ocean, fleet.events = self.vessels, self.ocean, events
        return fleet

    @cached_property
    def found_vessels(self) -> DataFrame:
        """Every entry of the saved search pages, flattened."""
        return flatten_vessels(
            explode_page_entries(
                self.inputs.read("vessel_pages"), schemas.VESSEL_ENTRY_SCHEMA
            )
        )

    @cached_property
    def found_events(self) -> DataFrame:
        """Every entry of the saved event pages, flattened."""
        return flatten_events(
            explode_page_entries(
                self.inputs.read("event_pages"), schemas.EVENT_ENTRY_SCHEMA
            )
        )

    @cached_property
    def fresh_vessels(self) -> DataFrame:
        """The active, deduplicated vessels from the saved search pages."""
        return select_fleet(
            self.found_vessels, self.inputs.search_scope(), self.settings
        )

    @cached_property
    def vessels(self) -> DataFrame:
        """Previously loaded vessels, with the ``usable`` flag."""
        return flag_usable(self.inputs.read("vessels"))

    @cached_property
    def events(self) -> DataFrame:
        """Previously loaded event deliveries."""
        return self.inputs.read("vessel_events")

    @cached_property
    def sst_cells(self) -> DataFrame:
        """The full-resolution sea surface temperature grid."""
        return grids.to_long_format(self.inputs.read("sst_cells"), schemas.SST)

    @cached_property
    def chl_cells(self) -> DataFrame:
        """The full-resolution chlorophyll grid."""
        return grids.to_long_format(self.inputs.read("chl_cells"), schemas.CHL)

    @cached_property
    def all_cells(self) -> DataFrame:
        """Both grids at full resolution."""
        return self.sst_cells.unionByName(self.chl_cells)

    @cached_property
    def cells(self) -> DataFrame:
        """Both grids after downsampling."""
        return grids.downsample_cells(self.all_cells, self.settings)

    @cached_property
    def ocean(self) -> OceanGrid:
        """The downsampled grids, ready for voyage sampling."""
        return OceanGrid(self.cells, self.settings.box_degrees)

    @cached_property
    def voyages(self) -> DataFrame:
        """The numbered voyages derived from the events."""
        return derive_voyages(self.events)

    @cached_property
    def windows(self) -> DataFrame:
        """The sampling location and time window of each voyage."""
        return sampling.build_sampling_windows(self.voyages, self.settings)

    def voyages_and_ocean(self) -> tuple[DataFrame, OceanGrid]:
        """Compute the voyages and the ocean grid concurrently and return both for sampling."""
        run_concurrently(
            self.inputs.spark, lambda: self.voyages, lambda: self.ocean.series
        )
        return self.voyages, self.ocean

    @cached_property
    def samples(self) -> DataFrame:
        """The ocean conditions sampled for each voyage."""
        voyages, ocean = self.voyages_and_ocean()
        return sampling.sample_windows(
            sampling.build_sampling_windows(voyages, self.settings), ocean
        )

    def voyages_with_water(self, *extra_columns: str) -> DataFrame:
        """Return each voyage's id, vessel, duration and ``extra_columns``, with its ocean sample if it has one."""
        return sampling.with_ocean_samples(
            *self.voyages_and_ocean(), self.settings, extra_columns
        )

    def signals_from(self, *voyage_facts: DataFrame) -> DataFrame:
        """Compute each usable vessel's scoring signals from the given voyage durations and ocean samples."""
        return materialise(
            scoring.compute_vessel_signals(
                get_usable_vessel_ids(self.vessels), self.events, *voyage_facts
            )
        )

    @cached_property
    def signals(self) -> DataFrame:
        """The scoring signals of each usable vessel."""
        return self.signals_from(self.voyages_with_water())

    @cached_property
    def scores(self) -> DataFrame:
        """The score and risk band of each usable vessel."""
        return materialise(scoring.score_fleet(self.signals, self.settings))
