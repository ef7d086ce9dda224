-- uses: grid_cells
WITH readings AS (
    SELECT lat_idx, lon_idx, cell_value AS kelvin, 2 * pi() * (obs_date - DATE '2025-07-01') / 365 AS angle,
           cos(angle) AS c, sin(angle) AS s
    FROM grid_cells
    WHERE variable_name = 'analysed_sst' AND cell_value IS NOT NULL
), curves AS (
    SELECT lat_idx, lon_idx, count(*) AS n_days, var_pop(c) * var_pop(s) - covar_pop(c, s) ** 2 AS determinant,
           (covar_pop(c, kelvin) * var_pop(s) - covar_pop(s, kelvin) * covar_pop(c, s)) / determinant AS cos_term,
           (covar_pop(s, kelvin) * var_pop(c) - covar_pop(c, kelvin) * covar_pop(c, s)) / determinant AS sin_term,
           avg(kelvin) - cos_term * avg(c) - sin_term * avg(s) AS base_kelvin
    FROM readings
    GROUP BY lat_idx, lon_idx
    HAVING count(*) >= 90
)
SELECT lat_idx, lon_idx, n_days, base_kelvin, cos_term, sin_term,
       sqrt(avg((kelvin - base_kelvin - cos_term * c - sin_term * s) ** 2)) AS rmse_kelvin
FROM curves JOIN readings USING (lat_idx, lon_idx)
GROUP BY ALL
