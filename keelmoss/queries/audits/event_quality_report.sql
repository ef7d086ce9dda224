-- NaN is tested as text: Parquet statistics leave it out, and DuckDB would fold isnan() away.
SELECT rule_name, n_failed, n_checked
FROM (
    SELECT count(*) AS n_checked,
           count(*) FILTER (coalesce(event_id, '') = '') AS missing_id,
           count(*) FILTER (coalesce(vessel_id, '') = '') AS missing_vessel,
           count(*) FILTER (
               coalesce(event_type, '') NOT IN ('port_visit', 'loitering', 'encounter', 'gap')
           ) AS unknown_type,
           count(*) FILTER (start_time IS NULL OR end_time IS NULL) AS missing_time,
           count(*) FILTER (end_time < start_time) AS negative_duration,
           count(*) FILTER (
               lat IS NULL OR lon IS NULL OR lat::TEXT LIKE '%nan' OR lon::TEXT LIKE '%nan'
           ) AS missing_position,
           count(*) FILTER (
               (abs(lat) > 90 AND lat::TEXT NOT LIKE '%nan') OR (abs(lon) > 180 AND lon::TEXT NOT LIKE '%nan')
           ) AS position_out_of_range,
           count(*) FILTER (
               end_time < TIMESTAMPTZ '2025-07-01 00:00:00Z' OR start_time >= TIMESTAMPTZ '2026-01-01 00:00:00Z'
           ) AS outside_window
    FROM vessel_events
) UNPIVOT (n_failed FOR rule_name IN (* EXCLUDE (n_checked)))
