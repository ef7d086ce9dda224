-- uses: sampling_windows, window_means
SELECT row_number() OVER (ORDER BY departure_month, w.voyage_id) AS id, w.voyage_id, vessel_id,
       printf('%.4f', mid_lat)::DOUBLE AS mid_lat, printf('%.4f', mid_lon)::DOUBLE AS mid_lon,
       (window_start AT TIME ZONE 'UTC')::DATE AS start_date, (window_end AT TIME ZONE 'UTC')::DATE AS end_date,
       printf('%.3f', sst.mean_value - 273.15)::DOUBLE AS sst_celsius,
       printf('%.4f', chl.mean_value)::DOUBLE AS chl_mg_m3
FROM sampling_windows w
LEFT JOIN window_means sst ON sst.voyage_id = w.voyage_id AND sst.variable_name = 'analysed_sst'
LEFT JOIN window_means chl ON chl.voyage_id = w.voyage_id AND chl.variable_name = 'CHL'
