-- Both whole grids in one table.
-- NaN is tested as text: Parquet statistics leave it out, and DuckDB would fold isnan() away.
SELECT variable_name, date_trunc('month', obs_time AT TIME ZONE 'UTC')::DATE AS obs_month,
       (obs_time AT TIME ZONE 'UTC')::DATE AS obs_date, obs_time, lat_idx, lon_idx, latitude, longitude,
       if(reading::TEXT LIKE '%nan', NULL, reading) AS cell_value, stride
FROM (
    SELECT 'analysed_sst' AS variable_name, 20 AS stride, * RENAME (analysed_sst AS reading) FROM sst_cells
    UNION ALL
    SELECT 'CHL', 25, * FROM chl_cells
)
