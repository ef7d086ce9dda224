-- uses: grid_cells
SELECT variable_name, latitude, longitude, lat_position, lon_position, kept,
       count(*) FILTER (stored) AS n_stored_rows, avg(cell_value) FILTER (stored) AS mean_value
FROM (
    SELECT *, lat_position % stride = 0 AND lon_position % stride = 0 AS kept,
           kept AND obs_date BETWEEN DATE '2025-07-01' AND DATE '2025-12-31' AS stored
    FROM (
        SELECT *, dense_rank() OVER (PARTITION BY variable_name ORDER BY latitude)::INT - 1 AS lat_position,
               dense_rank() OVER (PARTITION BY variable_name ORDER BY longitude)::INT - 1 AS lon_position
        FROM grid_cells
    )
)
GROUP BY ALL
