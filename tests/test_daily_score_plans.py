"""Physical plan tests for carrying scores forward from day to day."""

from datetime import date

from keelmoss.analytics.score_history import compute_daily_scores
from keelmoss.schemas import DATE, SIGNALS_SCHEMA, struct_of
from tests.builders import make_df, get_physical_plan, values


def test_forward_fills_exposures_without_shuffling_by_vessel(spark):
    first_day, second_day, third_day = (date(2025, 7, day) for day in (1, 2, 9))
    zero_idle_hours = {"total_loitering_hrs": 0.0, "total_gap_hrs": 0.0}
    changes = [("a", first_day, 1.0), ("b", second_day, 2.0), ("a", third_day, 8.0)]
    signals = [
        {"vessel_id": vessel_id, "change_date": day, "total_days_at_sea": days}
        | zero_idle_hours
        for vessel_id, day, days in changes
    ]
    scores = compute_daily_scores(
        make_df(spark, struct_of(SIGNALS_SCHEMA, change_date=DATE), signals)
    )
    assert "hashpartitioning(vessel_id" not in get_physical_plan(scores)
    assert values(
        scores, "vessel_id", "change_date", "has_new_events", "fouling_exposure_score"
    ) == [
        ("a", first_day, True, 100),
        ("a", second_day, False, 50),
        ("a", third_day, True, 100),
        ("b", second_day, True, 100),
        ("b", third_day, False, 25),
    ]
