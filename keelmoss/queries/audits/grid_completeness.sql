-- uses: grid_cells
WITH calendar AS (
    SELECT variable_name,
           unnest(generate_series(DATE '2025-07-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS obs_date,
           (SELECT count(DISTINCT (lat_idx, lon_idx))
            FROM grid_cells c WHERE c.variable_name = v.variable_name) AS n_points
    FROM (SELECT unnest(['analysed_sst', 'CHL']) AS variable_name) v
)
SELECT variable_name, obs_date, count(obs_time) AS n_cells, count(obs_time) - count(cell_value) AS n_masked,
       n_points - count(obs_time) AS n_absent
FROM calendar LEFT JOIN grid_cells USING (variable_name, obs_date)
GROUP BY variable_name, obs_date, n_points
