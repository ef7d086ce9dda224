-- NaN is tested as text: Parquet statistics leave it out, and DuckDB would fold isnan() away.
SELECT row_number() OVER (ORDER BY vessel_id, place) AS voyage_id, vessel_id,
       end_time AS port_departure_time,
       successor.start_time AS port_arrival_time,
       printf('%.2f', (epoch_us(successor.start_time) - epoch_us(end_time)) / 1e6 / 86400)::DOUBLE AS days_at_sea,
       lat AS from_lat, lon AS from_lon, successor.lat AS to_lat, successor.lon AS to_lon,
       eez AS from_eez, successor.eez AS to_eez
FROM (
    SELECT *, row_number() OVER in_order AS place,
           lead(struct_pack(start_time, lat, lon, eez)) OVER in_order AS successor
    FROM (
        SELECT * REPLACE (if(lat::TEXT LIKE '%nan', NULL, lat) AS lat, if(lon::TEXT LIKE '%nan', NULL, lon) AS lon)
        FROM vessel_events
        WHERE event_type = 'port_visit' AND vessel_id IS NOT NULL
    )
    WINDOW in_order AS (PARTITION BY vessel_id ORDER BY start_time, event_id, end_time, lat, lon, eez)
)
WHERE successor IS NOT NULL AND coalesce(successor.start_time > end_time, true)
