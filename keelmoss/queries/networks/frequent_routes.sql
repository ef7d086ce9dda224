-- uses: port_trips
SELECT from_lat_cell, from_lon_cell, to_lat_cell, to_lon_cell, count(*) AS approx_trips
FROM port_trips
GROUP BY ALL
HAVING count(*) / (SELECT count(*) FROM port_trips) >= 0.002
