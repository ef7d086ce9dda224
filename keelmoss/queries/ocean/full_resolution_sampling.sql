-- uses: sampling_windows, grid_cells
SELECT voyage_id, count(sst) AS n_sst_values, count(chl) AS n_chl_values,
       avg(sst) - 273.15 AS sst_celsius, avg(chl) AS chl_mg_m3
FROM sampling_windows
LEFT JOIN (
    SELECT voyage_id, if(variable_name = 'analysed_sst', cell_value, NULL) AS sst,
           if(variable_name = 'CHL', cell_value, NULL) AS chl
    FROM (
        SELECT *,
            unnest(generate_series(epoch_us(window_start) // 86400000000, epoch_us(window_end) // 86400000000)) AS day
        FROM sampling_windows
    ) JOIN grid_cells ON epoch_us(obs_time) // 86400000000 = day
    WHERE obs_month = departure_month AND obs_time BETWEEN window_start AND window_end
      AND latitude BETWEEN mid_lat - 2 AND mid_lat + 2 AND longitude BETWEEN mid_lon - 2 AND mid_lon + 2
) USING (voyage_id)
GROUP BY ALL
