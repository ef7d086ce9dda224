-- uses: previous = build_scores(vessel_events: events_loaded_in_time)
-- uses: build_scores
SELECT vessel_id,
       EXISTS (
           FROM vessel_events e WHERE e.vessel_id = s.vessel_id AND loaded_at >= TIMESTAMPTZ '2026-01-01 00:00:00Z'
       ) AS has_new_events,
       previous.fouling_exposure_score AS previous_score, previous.risk_category AS previous_category,
       s.fouling_exposure_score, s.risk_category
FROM build_scores s JOIN previous USING (vessel_id)
