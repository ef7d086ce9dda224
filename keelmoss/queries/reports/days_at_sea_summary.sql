-- uses: build_voyages
SELECT n_rows, n_vessels, n_days_values, round_even(COLUMNS('^(.*_days)$') * 100, 0) / 100 AS '\1'
FROM (
    SELECT count(*) AS n_rows, count(DISTINCT vessel_id) AS n_vessels, count(days_at_sea) AS n_days_values,
           avg(days_at_sea) AS mean_days, stddev_samp(days_at_sea) AS std_days, min(days_at_sea) AS min_days,
           quantile_cont(days_at_sea, 0.25) AS p25_days, quantile_cont(days_at_sea, 0.5) AS median_days,
           quantile_cont(days_at_sea, 0.75) AS p75_days, max(days_at_sea) AS max_days
    FROM build_voyages
)
