-- uses: build_voyages, build_environmental, build_scores
SELECT vessel_id, coalesce(v.n, 0) AS n_voyage_rows, coalesce(e.n, 0) AS n_environmental_rows,
       fouling_exposure_score, risk_category
FROM (SELECT vessel_id, count(*) AS n FROM build_voyages GROUP BY ALL) v
LEFT JOIN (SELECT vessel_id, count(*) AS n FROM build_environmental GROUP BY ALL) e USING (vessel_id)
FULL JOIN build_scores USING (vessel_id)
