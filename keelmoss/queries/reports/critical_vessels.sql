-- uses: build_scores
SELECT vessel_id, imo, mmsi, ship_name, flag, vessel_type_query,
       total_days_at_sea, total_loitering_hrs, fouling_exposure_score
FROM build_scores JOIN vessels USING (vessel_id)
WHERE risk_category = 'Critical'
