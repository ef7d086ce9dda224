-- uses: located_voyages
SELECT voyage_id, vessel_id,
       2 * 6371 * asin(sqrt(least(1, sin(radians(to_lat - from_lat) / 2) ** 2
           + cos(radians(from_lat)) * cos(radians(to_lat)) * sin(radians(to_lon - from_lon) / 2) ** 2))) AS distance_km,
       distance_km / ((epoch_us(port_arrival_time) - epoch_us(port_departure_time)) / 3.6e9) AS speed_kmh
FROM located_voyages
WHERE speed_kmh > 100
