WITH RECURSIVE loitering AS (
    SELECT vessel_id, floor(lat * 4)::INT AS y, floor(if(lon = 180, -180, lon) * 4)::INT AS x
    FROM vessel_events
    WHERE event_type = 'loitering' AND vessel_id IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
), busy AS (
    SELECT y, x FROM loitering GROUP BY ALL HAVING count(DISTINCT vessel_id) >= 3
), connected AS (
    SELECT y, x, y AS other_y, x AS other_x FROM busy
    UNION
    SELECT c.y, c.x, b.y, b.x
    FROM connected c JOIN busy b ON abs(b.y - other_y) <= 1 AND abs(b.x - other_x) IN (0, 1, 1439)
), hotspots AS (
    SELECT y, x, min([other_y, other_x]) AS corner, count(*) AS n_squares FROM connected GROUP BY ALL
)
SELECT corner[1] AS lat_square, corner[2] AS lon_square, n_squares,
       count(*) AS n_events, count(DISTINCT vessel_id) AS n_vessels
FROM loitering JOIN hotspots USING (y, x)
GROUP BY ALL
