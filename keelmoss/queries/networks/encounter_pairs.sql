WITH attendance AS (
    SELECT DISTINCT vessel_id, start_time, end_time, lat, lon
    FROM vessel_events
    WHERE event_type = 'encounter' AND abs(lat) <= 90 AND abs(lon) <= 180
)
SELECT a.vessel_id AS vessel_a, b.vessel_id AS vessel_b, count(*) AS n_meetings,
       min(start_time) AS first_start, max(start_time) AS last_start
FROM attendance a JOIN attendance b USING (start_time, end_time, lat, lon)
WHERE a.vessel_id < b.vessel_id
GROUP BY ALL
