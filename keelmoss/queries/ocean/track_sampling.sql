-- uses: located_voyages, sampling_windows, load_ocean_grids
WITH tracks AS (
    SELECT *, epoch_us(port_departure_time) AS since, epoch_us(port_arrival_time) AS until,
           generate_series((since + 86399999999) // 86400000000 * 86400000000, until, 86400000000) AS midnights,
           to_lon - from_lon - 360 * ceil((to_lon - from_lon - 180) / 360) AS eastward
    FROM located_voyages SEMI JOIN sampling_windows USING (voyage_id)
), positions AS (
    SELECT voyage_id, midnight, (midnight - since) / (until - since) AS progress,
           from_lat + (to_lat - from_lat) * progress AS lat, from_lon + eastward * progress AS lon
    FROM (SELECT *, unnest(midnights) AS midnight FROM tracks)
), days AS (
    SELECT voyage_id, midnight, variable_name, avg(cell_value) AS day_value
    FROM positions JOIN load_ocean_grids ON epoch_us(obs_time) = midnight
    WHERE latitude BETWEEN lat - 2 AND lat + 2
      AND longitude + 360 * round((lon - longitude) / 360) BETWEEN lon - 2 AND lon + 2
    GROUP BY ALL
)
SELECT voyage_id, vessel_id, len(midnights) AS n_days,
       avg(day_value) FILTER (variable_name = 'analysed_sst') - 273.15 AS sst_celsius,
       avg(day_value) FILTER (variable_name = 'CHL') AS chl_mg_m3
FROM tracks LEFT JOIN days USING (voyage_id)
GROUP BY ALL
