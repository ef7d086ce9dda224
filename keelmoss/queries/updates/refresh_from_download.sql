-- uses: rebuilt = rows_and_scores(vessels: upsert_vessels, vessel_events: merge_events)
-- uses: previous = build_scores(vessel_events: dedup_events)
SELECT vessel_id, n_event_rows, n_voyage_rows, n_environmental_rows, rebuilt.total_days_at_sea,
       previous.fouling_exposure_score AS previous_score, rebuilt.fouling_exposure_score, rebuilt.risk_category
FROM rebuilt LEFT JOIN previous USING (vessel_id)
