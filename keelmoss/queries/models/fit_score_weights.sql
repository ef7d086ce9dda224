-- uses: build_scores
-- The normal equations of the three centred figures x, y and z against the finding t, solved by Cramer's rule.
-- NaN is tested as text: Parquet statistics leave it out, and DuckDB would fold isnan() away.
WITH examples AS (
    SELECT total_days_at_sea * sst_weight * chl_weight AS x, total_loitering_hrs / 24 AS y, total_gap_hrs / 24 AS z,
           fouled_pct AS t
    FROM hull_inspections JOIN build_scores USING (vessel_id)
    WHERE fouled_pct::TEXT NOT LIKE '%nan'
), moments AS (
    SELECT count(*) AS n_examples, avg(x) AS mean_x, avg(y) AS mean_y, avg(z) AS mean_z, avg(t) AS mean_t,
           if(count(*) > 0, array_value(covar_pop(x, x), covar_pop(x, y), covar_pop(x, z)), NULL) AS xs,
           if(count(*) > 0, array_value(covar_pop(y, x), covar_pop(y, y), covar_pop(y, z)), NULL) AS ys,
           if(count(*) > 0, array_value(covar_pop(z, x), covar_pop(z, y), covar_pop(z, z)), NULL) AS zs,
           if(count(*) > 0, array_value(covar_pop(t, x), covar_pop(t, y), covar_pop(t, z)), NULL) AS ts
    FROM examples
), solved AS (
    SELECT *, array_dot_product(xs, array_cross_product(ys, zs)) AS determinant,
           if(determinant > 1e-12 * xs[1] * ys[2] * zs[3], determinant, NULL) AS divisor,
           array_dot_product(ts, array_cross_product(ys, zs)) / divisor AS per_x,
           array_dot_product(xs, array_cross_product(ts, zs)) / divisor AS per_y,
           array_dot_product(xs, array_cross_product(ys, ts)) / divisor AS per_z
    FROM moments
)
SELECT unnest(['intercept', 'sea_days', 'loitering_days', 'gap_days']) AS term,
       unnest([mean_t - per_x * mean_x - per_y * mean_y - per_z * mean_z, per_x, per_y, per_z]) AS coefficient,
       n_examples
FROM solved
