-- uses: build_scores
SELECT vessel_id, fouling_exposure_score, voyage_id, port_departure_time, days_at_sea, sst_celsius, chl_mg_m3
FROM build_scores
JOIN build_voyages USING (vessel_id)
LEFT JOIN (SELECT voyage_id, sst_celsius, chl_mg_m3 FROM build_environmental) USING (voyage_id)
WHERE risk_category = 'Critical'
