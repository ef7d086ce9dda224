-- uses: rebuilt = rows_and_scores(vessels: vessels_active_in_august, vessel_events: events_left_in_august, sampled_months: months_from_august)
SELECT vessel_id, n_event_rows IS NULL AS retired,
       coalesce(stored.n, 0) - coalesce(n_event_rows, 0) AS n_events_removed, coalesce(n_event_rows, 0) AS n_event_rows,
       coalesce(n_voyage_rows, 0) AS n_voyage_rows, coalesce(n_environmental_rows, 0) AS n_environmental_rows,
       fouling_exposure_score, risk_category
FROM vessels
LEFT JOIN rebuilt USING (vessel_id)
LEFT JOIN (SELECT vessel_id, count(*) AS n FROM vessel_events GROUP BY ALL) stored USING (vessel_id)
