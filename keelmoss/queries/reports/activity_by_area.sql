SELECT (floor(lat / 10) * 10)::INT AS lat_cell, (floor(lon / 10) * 10)::INT AS lon_cell,
       count(*) AS n_events, count(DISTINCT vessel_id) AS n_vessels
FROM vessel_events
WHERE abs(lat) <= 90 AND abs(lon) <= 180
GROUP BY ALL
