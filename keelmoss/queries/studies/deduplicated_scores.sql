-- uses: clean = build_scores(vessel_events: dedup_events)
-- uses: build_scores
SELECT vessel_id, s.fouling_exposure_score, s.risk_category,
       clean.fouling_exposure_score AS clean_score, clean.risk_category AS clean_category,
       s.risk_category IS DISTINCT FROM clean.risk_category AS band_changed
FROM build_scores s JOIN clean USING (vessel_id)
