-- uses: events_left = events_left_in_august(vessel_events: dedup_events)
-- uses: moved = rows_and_first_dates(vessels: vessels_active_in_august, vessel_events: events_left, sampled_months: months_from_august)
-- uses: merged_vessels = upsert_vessels(vessels: vessels_active_in_august, window_start: start_of_august)
-- uses: merged_events = merge_events(dedup_events: events_left, window_start: start_of_august)
-- uses: refreshed = rows_and_first_dates(vessels: merged_vessels, vessel_events: merged_events, sampled_months: months_from_august)
SELECT 1 AS phase, * FROM moved
UNION ALL
SELECT unnest([2, 3]), * FROM refreshed
