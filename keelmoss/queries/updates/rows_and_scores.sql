-- Every vessel with its rows in the other tables, and its score if it has one.
-- uses: build_voyages, build_environmental, build_scores
SELECT vessel_id, coalesce(e.n, 0) AS n_event_rows, coalesce(v.n, 0) AS n_voyage_rows,
       coalesce(s.n, 0) AS n_environmental_rows, total_days_at_sea, fouling_exposure_score, risk_category
FROM vessels
LEFT JOIN (SELECT vessel_id, count(*) AS n FROM vessel_events GROUP BY ALL) e USING (vessel_id)
LEFT JOIN (SELECT vessel_id, count(*) AS n FROM build_voyages GROUP BY ALL) v USING (vessel_id)
LEFT JOIN (SELECT vessel_id, count(*) AS n FROM build_environmental GROUP BY ALL) s USING (vessel_id)
LEFT JOIN build_scores USING (vessel_id)
