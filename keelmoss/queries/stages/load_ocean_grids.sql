-- uses: grid_cells
SELECT * EXCLUDE (obs_date, stride)
FROM grid_cells
WHERE obs_date BETWEEN DATE '2025-07-01' AND DATE '2025-12-31' AND lat_idx % stride = 0 AND lon_idx % stride = 0
