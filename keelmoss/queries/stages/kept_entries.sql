-- uses: flatten_events, build_vessels, window_start
SELECT * EXCLUDE (bad_time)
FROM flatten_events
WHERE NOT bad_time
  AND vessel_id IN (SELECT vessel_id FROM build_vessels WHERE usable)
  AND coalesce(end_time >= (FROM window_start), true)
  AND coalesce(start_time < TIMESTAMPTZ '2026-01-01 00:00:00Z', true)
