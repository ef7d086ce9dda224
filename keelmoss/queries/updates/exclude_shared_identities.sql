-- uses: previous = build_scores(vessel_events: dedup_events)
-- uses: rebuilt = rows_and_scores(vessels: vessels_of_one_hull, vessel_events: events_of_one_hull)
SELECT vessel_id, n_event_rows IS NULL AS retired,
       coalesce(stored.n, 0) - coalesce(n_event_rows, 0) AS n_events_removed, coalesce(n_event_rows, 0) AS n_event_rows,
       coalesce(n_voyage_rows, 0) AS n_voyage_rows, coalesce(n_environmental_rows, 0) AS n_environmental_rows,
       rebuilt.fouling_exposure_score, rebuilt.risk_category, previous.fouling_exposure_score AS previous_score
FROM vessels
LEFT JOIN rebuilt USING (vessel_id)
LEFT JOIN previous USING (vessel_id)
LEFT JOIN (SELECT vessel_id, count(*) AS n FROM dedup_events GROUP BY ALL) stored USING (vessel_id)
