-- uses: build_scores
SELECT risk_category, count(*) AS n_vessels, avg(total_days_at_sea) AS avg_days_at_sea,
       avg(total_loitering_hrs) AS avg_loitering_hrs, avg(total_gap_hrs) AS avg_gap_hrs,
       avg(avg_sst_celsius) AS avg_sst_celsius
FROM build_scores
GROUP BY ALL
