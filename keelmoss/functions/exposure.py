"""The exposure model: converts water conditions and durations into a score and a risk band."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelmoss.functions.numeric import clamp, round_scaled

ZERO_CELSIUS_KELVIN = 273.15

# Temperature and chlorophyll weights are clamped to this range. Missing readings get the neutral weight.
MIN_WEIGHT = 0.5
NEUTRAL_WEIGHT = 1.0
MAX_WEIGHT = 1.5

# Lower bound on chlorophyll in mg/m3, which keeps its logarithm finite.
CHL_FLOOR = 0.01

# Inclusive upper score bound of each risk band. The first band starts at 0.
BANDS = {"Low": 25, "Medium": 50, "High": 75, "Critical": 100}
CRITICAL = "Critical"

SCORE_DIGITS = 1


def kelvin_to_celsius(kelvin: Column) -> Column:
    """Convert a temperature from kelvin (the grid unit) to Celsius (the stored unit)."""
    return kelvin - ZERO_CELSIUS_KELVIN


def log_chl(chl: Column) -> Column:
    """Return log10 of a chlorophyll concentration floored at ``CHL_FLOOR``, preserving missing values."""
    return F.log10(F.when(chl < CHL_FLOOR, CHL_FLOOR).otherwise(chl))


def _clamp_weight(value: Column) -> Column:
    return F.coalesce(clamp(value, MIN_WEIGHT, MAX_WEIGHT), F.lit(NEUTRAL_WEIGHT))


def sst_weight(celsius: Column) -> Column:
    """Return a weight rising linearly from 0.5 to 1.5 over 0 to 30 degrees Celsius, as warm water speeds fouling."""
    return _clamp_weight(0.5 + celsius / 30)


def chl_weight(chl: Column) -> Column:
    """Return a weight that is 1 at 1 mg/m3 and rises by 0.2 per tenfold increase, as plankton promotes fouling."""
    return _clamp_weight(1.0 + 0.2 * log_chl(chl))


def raw_exposure(
    sailing_days: Column,
    loitering_hrs: Column,
    gap_hrs: Column,
    loitering_weight: Column | float,
    gap_weight: Column | float,
) -> Column:
    """Return exposure in days: sailing days plus weighted loitering and transmission gap days."""
    return (
        sailing_days + loitering_hrs / 24 * loitering_weight + gap_hrs / 24 * gap_weight
    )


def relative_score(exposure: Column, fleet_max: Column) -> Column:
    """Return exposure as a percentage of the fleet maximum, to one decimal; 0 unless the maximum is positive."""
    return F.when(
        fleet_max > 0,
        round_scaled(F.try_divide(exposure, fleet_max) * 100, SCORE_DIGITS),
    ).otherwise(0.0)


def risk_band(score: Column) -> Column:
    """Map a score to its risk band. Upper bounds are inclusive; scores outside [0, 100] return null."""
    band = F.when(score < 0, F.lit(None).cast("string"))
    for name, upper_bound in BANDS.items():
        band = band.when(score <= upper_bound, name)
    return band
