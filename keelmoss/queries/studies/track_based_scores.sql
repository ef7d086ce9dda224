-- uses: track_sampling, build_scores
WITH water AS (
    SELECT vessel_id, avg(round_even(sst_celsius * 1e3, 0)) / 1e3 AS sst,
           avg(round_even(chl_mg_m3 * 1e4, 0)) / 1e4 AS chl
    FROM track_sampling
    GROUP BY ALL
), exposed AS (
    SELECT *, total_days_at_sea
                  * if(sst IS NULL, 1, greatest(0.5, least(1.5, 0.5 + sst / 30)))
                  * if(chl IS NULL, 1, least(1.5, 1 + 0.2 * log10(greatest(chl, 0.01))))
                  + total_loitering_hrs / 24 * 0.5 + total_gap_hrs / 24 * 0.3 AS exposure
    FROM build_scores LEFT JOIN water USING (vessel_id)
)
SELECT vessel_id, fouling_exposure_score, risk_category,
       if(largest > 0, round_even(exposure / largest * 100 * 10, 0) / 10, 0) AS track_score,
       CASE WHEN track_score > 75 THEN 'Critical' WHEN track_score > 50 THEN 'High'
            WHEN track_score > 25 THEN 'Medium' WHEN track_score >= 0 THEN 'Low'
       END AS track_category,
       risk_category IS DISTINCT FROM track_category AS band_changed
FROM (SELECT *, max(exposure) OVER () AS largest FROM exposed)
