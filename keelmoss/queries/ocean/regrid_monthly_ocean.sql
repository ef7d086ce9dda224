-- uses: grid_cells
SELECT obs_month, floor(latitude)::INT AS lat_cell, floor(longitude)::INT AS lon_cell,
       count(*) FILTER (variable_name = 'analysed_sst') AS n_sst_values,
       count(*) FILTER (variable_name = 'CHL') AS n_chl_values,
       avg(cell_value) FILTER (variable_name = 'analysed_sst') - 273.15 AS sst_celsius,
       avg(cell_value) FILTER (variable_name = 'CHL') AS chl_mg_m3,
       if(sst_celsius IS NULL, 1, greatest(0.5, least(1.5, 0.5 + sst_celsius / 30)))
           * if(chl_mg_m3 IS NULL, 1, least(1.5, 1 + 0.2 * log10(greatest(chl_mg_m3, 0.01)))) AS water_weight
FROM grid_cells
WHERE cell_value IS NOT NULL AND obs_date BETWEEN DATE '2025-07-01' AND DATE '2025-12-31'
GROUP BY obs_month, lat_cell, lon_cell
