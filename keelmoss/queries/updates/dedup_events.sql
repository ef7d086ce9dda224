-- NaN is tested as text: Parquet statistics leave it out, and DuckDB would fold isnan() away.
SELECT *, count(*) OVER (PARTITION BY event_id) AS n_deliveries
FROM (
    SELECT event_id, vessel_id, event_type, start_time, end_time,
           if(COLUMNS('^(lat|lon|dist_.*)$')::TEXT LIKE '%nan', NULL, COLUMNS('^(lat|lon|dist_.*)$')) AS '\1',
           eez, major_fao, loaded_at
    FROM vessel_events
    WHERE event_id IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY loaded_at DESC, end_time DESC, vessel_id DESC, event_type DESC, start_time DESC, lat DESC, lon DESC,
             dist_from_shore_start_km DESC, dist_from_shore_end_km DESC,
             dist_from_port_start_km DESC, dist_from_port_end_km DESC, eez DESC, major_fao DESC
) = 1
