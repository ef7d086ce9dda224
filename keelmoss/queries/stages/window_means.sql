-- uses: sampling_windows, load_ocean_grids
SELECT voyage_id, variable_name, count(*) AS n_values, avg(cell_value) AS mean_value
FROM (
    SELECT *, unnest(generate_series(epoch_us(window_start) // 86400000000, epoch_us(window_end) // 86400000000)) AS day
    FROM sampling_windows
) JOIN load_ocean_grids ON epoch_us(obs_time) // 86400000000 = day
WHERE cell_value IS NOT NULL
  AND obs_month = departure_month AND obs_time BETWEEN window_start AND window_end
  AND latitude BETWEEN mid_lat - 2 AND mid_lat + 2 AND longitude BETWEEN mid_lon - 2 AND mid_lon + 2
GROUP BY ALL
