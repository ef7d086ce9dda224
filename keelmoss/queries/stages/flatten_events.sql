SELECT page_id, entry_index::INT AS entry_index,
       entry ->> 'id' AS event_id,
       entry ->> '$.vessel.id' AS vessel_id,
       entry ->> 'type' AS event_type,
       try_cast(entry ->> 'start' AS TIMESTAMPTZ) AS start_time,
       try_cast(entry ->> 'end' AS TIMESTAMPTZ) AS end_time,
       printf('%.2f', (epoch_us(end_time) - epoch_us(start_time)) / 1e6 / 3600)::DOUBLE AS duration_hrs,
       (entry ->> '$.position.lat')::DOUBLE AS lat,
       (entry ->> '$.position.lon')::DOUBLE AS lon,
       (entry ->> '$.distances.startDistanceFromShoreKm')::DOUBLE AS dist_from_shore_start_km,
       (entry ->> '$.distances.endDistanceFromShoreKm')::DOUBLE AS dist_from_shore_end_km,
       (entry ->> '$.distances.startDistanceFromPortKm')::DOUBLE AS dist_from_port_start_km,
       (entry ->> '$.distances.endDistanceFromPortKm')::DOUBLE AS dist_from_port_end_km,
       entry ->> '$.regions.eez[0]' AS eez,
       entry ->> '$.regions.majorFao[0]' AS major_fao,
       ((entry ->> 'start') IS NOT NULL AND start_time IS NULL)
           OR ((entry ->> 'end') IS NOT NULL AND end_time IS NULL) AS bad_time
FROM (
    SELECT page_id, unnest(entries) AS entry, generate_subscripts(entries, 1) - 1 AS entry_index
    FROM (
        SELECT page_id, CASE WHEN json_valid(body) THEN json_extract(body, '$.entries[*]') END AS entries
        FROM event_pages
        WHERE http_status = 200
    )
)
