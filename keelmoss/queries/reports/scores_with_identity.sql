-- uses: build_scores
SELECT s.*, imo, mmsi, ship_name, flag, vessel_type_query FROM build_scores s JOIN vessels USING (vessel_id)
