-- uses: load_ocean_grids
WITH RECURSIVE cells AS (
    SELECT obs_time, lat_idx, lon_idx, cell_value FROM load_ocean_grids WHERE variable_name = 'analysed_sst'
), valued(obs_time, lat_idx, lon_idx, sst_kelvin, fill_round) USING KEY (obs_time, lat_idx, lon_idx) AS (
    SELECT *, 0 FROM cells WHERE cell_value IS NOT NULL
    UNION ALL
    SELECT masked.obs_time, masked.lat_idx, masked.lon_idx, avg(near.sst_kelvin), max(near.fill_round) + 1
    FROM (FROM cells ANTI JOIN recurring.valued USING (obs_time, lat_idx, lon_idx)) masked
    JOIN recurring.valued near ON near.obs_time = masked.obs_time
    WHERE abs(near.lat_idx - masked.lat_idx) <= 20 AND abs(near.lon_idx - masked.lon_idx) <= 20
    GROUP BY ALL
)
SELECT * EXCLUDE (cell_value) FROM cells LEFT JOIN valued USING (obs_time, lat_idx, lon_idx) WHERE cell_value IS NULL
