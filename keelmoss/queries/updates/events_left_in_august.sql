-- uses: vessels_active_in_august
FROM vessel_events
ANTI JOIN (FROM vessels ANTI JOIN vessels_active_in_august USING (vessel_id)) USING (vessel_id)
WHERE coalesce(end_time >= TIMESTAMPTZ '2025-08-01 00:00:00Z', true)
