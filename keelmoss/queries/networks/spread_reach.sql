-- uses: port_trips
WITH RECURSIVE arrivals AS (
    (
        SELECT from_lat_cell AS lat_cell, from_lon_cell AS lon_cell, TIMESTAMPTZ '2025-07-01 00:00:00Z' AS arrived_at
        FROM port_trips
        GROUP BY from_lat_cell, from_lon_cell
        ORDER BY count(*) DESC, from_lat_cell, from_lon_cell
        LIMIT 1
    )
    UNION
    SELECT to_lat_cell, to_lon_cell, port_arrival_time
    FROM arrivals JOIN port_trips ON from_lat_cell = lat_cell AND from_lon_cell = lon_cell
    WHERE port_departure_time >= arrived_at
)
SELECT lat_cell, lon_cell, min(arrived_at) AS reached_at FROM arrivals GROUP BY ALL
