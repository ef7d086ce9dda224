"""Analysis parameters that affect pipeline results."""

from dataclasses import dataclass
from datetime import date, timedelta

# Default vessel types and flag states to search, each in descending priority order.
VESSEL_TYPES = ("CARGO", "BUNKER_OR_TANKER", "CARRIER", "SUPPORT", "OTHER_NON_FISHING")
FLAGS = (
    "GBR",
    "DEU",
    "GRC",
    "NOR",
    "DNK",
    "NLD",
    "ITA",
    "FRA",
    "ESP",
    "PRT",
    "SWE",
    "FIN",
    "BEL",
    "POL",
    "HRV",
    "MLT",
    "CYP",
    "EST",
    "LVA",
    "LTU",
    "IRL",
)


def next_month_start(day: date) -> date:
    """Return the first day of the next month, relative to ``day``."""
    return (day.replace(day=1) + timedelta(days=31)).replace(day=1)


def previous_month_start(day: date) -> date:
    """Return the first day of the previous month, relative to ``day``."""
    return (day.replace(day=1) - timedelta(days=1)).replace(day=1)


@dataclass(frozen=True)
class Settings:
    """Analysis window, sampling parameters and scoring weights.

    Attributes:
        date_from: First UTC day of the analysis window.
        date_to: Last UTC day of the analysis window, inclusive.
        sst_stride: Downsampling stride for the temperature grid; 20 gives one-degree resolution.
        chl_stride: Downsampling stride for the chlorophyll grid; 25 gives one-degree resolution.
        box_degrees: Half-width of the ocean sampling box around a position, in degrees of latitude and longitude.
        loitering_weight: Weight of a day of loitering relative to a day of sailing.
        gap_weight: Weight of a day without transponder signal relative to a day of sailing.
        search_cap: Maximum number of results to use per vessel search; ``None`` means no limit.
    """

    date_from: date = date(2025, 7, 1)
    date_to: date = date(2025, 12, 31)
    sst_stride: int = 20
    chl_stride: int = 25
    box_degrees: float = 2.0
    loitering_weight: float = 0.5
    gap_weight: float = 0.3
    search_cap: int | None = None

    def __post_init__(self) -> None:
        if self.date_to < self.date_from:
            raise ValueError("date_to must not be before date_from")
        if min(self.sst_stride, self.chl_stride) < 1:
            raise ValueError("strides must be at least 1")
        if not 0 < self.box_degrees < 90:
            raise ValueError("box_degrees must lie between 0 and 90")
        if min(self.loitering_weight, self.gap_weight) < 0:
            raise ValueError("weights must not be negative")
        if self.search_cap is not None and self.search_cap < 1:
            raise ValueError("search_cap must be at least 1")

    @property
    def day_after(self) -> date:
        """The exclusive end date of the analysis window."""
        return self.date_to + timedelta(days=1)

    @property
    def first_month(self) -> date:
        """The start date of the first month of ocean sampling."""
        return self.date_from.replace(day=1)

    @property
    def last_month(self) -> date:
        """The start date of the last month of ocean sampling."""
        return self.date_to.replace(day=1)

    @property
    def month_after(self) -> date:
        """The exclusive end date of the sampled months."""
        return next_month_start(self.date_to)


DEFAULT_SETTINGS = Settings()
