-- uses: grid_cells
SELECT lat_idx, lon_idx, obs_date + step::INT AS obs_date,
       cell_value + (next_value - cell_value) * step / (gap_days + 1) AS chl_filled, gap_days::INT AS gap_days
FROM (
    SELECT *, unnest(generate_series(1, gap_days)) AS step
    FROM (
        SELECT *, lead(obs_date) OVER in_time - obs_date - 1 AS gap_days, lead(cell_value) OVER in_time AS next_value
        FROM grid_cells
        WHERE variable_name = 'CHL' AND cell_value IS NOT NULL
        WINDOW in_time AS (PARTITION BY lat_idx, lon_idx ORDER BY obs_date)
    )
    WHERE gap_days <= 7
)
