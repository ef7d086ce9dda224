-- uses: located_voyages
SELECT floor(from_lat)::INT AS from_lat_cell, floor(from_lon)::INT AS from_lon_cell,
       floor(to_lat)::INT AS to_lat_cell, floor(to_lon)::INT AS to_lon_cell, port_departure_time, port_arrival_time
FROM located_voyages
WHERE from_lat_cell <> to_lat_cell OR from_lon_cell <> to_lon_cell
