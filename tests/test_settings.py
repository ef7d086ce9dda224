from datetime import date

import pytest

from keelmoss.settings import (
    DEFAULT_SETTINGS,
    FLAGS,
    VESSEL_TYPES,
    Settings,
    next_month_start,
    previous_month_start,
)
from keelmoss.sources.inputs import InputTables
from tests.builders import values


def test_sampled_months_include_partial_months_in_window():
    settings = Settings(date_from=date(2025, 11, 20), date_to=date(2026, 1, 5))
    assert (settings.first_month, settings.last_month) == (
        date(2025, 11, 1),
        date(2026, 1, 1),
    )
    assert (settings.day_after, settings.month_after) == (
        date(2026, 1, 6),
        date(2026, 2, 1),
    )


def test_month_arithmetic_handles_year_boundaries_and_short_months():
    assert next_month_start(date(2025, 12, 31)) == date(2026, 1, 1)
    assert (
        next_month_start(date(2025, 1, 31))
        == previous_month_start(date(2025, 3, 31))
        == date(2025, 2, 1)
    )


def test_default_weights_rank_gaps_below_loitering_below_sailing():
    assert 0 < DEFAULT_SETTINGS.gap_weight < DEFAULT_SETTINGS.loitering_weight < 1


@pytest.mark.parametrize(
    "wrong",
    [
        {"date_to": date(2025, 6, 30)},
        {"sst_stride": 0},
        {"box_degrees": 0},
        {"gap_weight": -1},
        {"search_cap": 0},
    ],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)


def test_missing_search_scope_table_falls_back_to_defaults(spark, sample_dir, tmp_path):
    default_scope = values(InputTables(spark, str(tmp_path)).search_scope())
    assert len(default_scope) == len(VESSEL_TYPES) * len(FLAGS)
    assert default_scope == values(InputTables(spark, sample_dir).search_scope())
