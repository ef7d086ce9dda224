-- A vessel's voyages as of each day that loads one of its visits are added on that day, and withdrawn on the next such.
-- NaN is tested as text: Parquet statistics leave it out, and DuckDB would fold isnan() away.
WITH visits AS (
    SELECT * REPLACE (if(lat::TEXT LIKE '%nan', NULL, lat) AS lat, if(lon::TEXT LIKE '%nan', NULL, lon) AS lon),
           (loaded_at AT TIME ZONE 'UTC')::DATE AS loaded_on
    FROM vessel_events
    WHERE event_type = 'port_visit' AND vessel_id IS NOT NULL
), load_days AS (
    SELECT *, lead(as_of) OVER (PARTITION BY vessel_id ORDER BY as_of) AS next_load
    FROM (SELECT DISTINCT vessel_id, loaded_on AS as_of FROM visits)
), states AS (
    SELECT *, lead(struct_pack(start_time, lat, lon, eez)) OVER (
        PARTITION BY vessel_id, as_of ORDER BY start_time, event_id, end_time, lat, lon, eez
    ) AS successor
    FROM visits JOIN load_days USING (vessel_id)
    WHERE loaded_on <= as_of
)
SELECT change_date, vessel_id, end_time AS port_departure_time, successor.start_time AS port_arrival_time,
       printf('%.2f', (epoch_us(successor.start_time) - epoch_us(end_time)) / 1e6 / 86400)::DOUBLE AS days_at_sea,
       lat AS from_lat, lon AS from_lon, successor.lat AS to_lat, successor.lon AS to_lon,
       eez AS from_eez, successor.eez AS to_eez, sum(step)::BIGINT AS n_change
FROM (SELECT *, unnest([as_of, next_load]) AS change_date, unnest([1, -1]) AS step FROM states)
WHERE change_date IS NOT NULL AND successor IS NOT NULL AND coalesce(successor.start_time > end_time, true)
GROUP BY ALL
HAVING n_change <> 0
