-- uses: vessel_signals
SELECT * EXCLUDE (exposure, largest),
       if(largest > 0, round_even(exposure / largest * 100 * 10, 0) / 10, 0) AS fouling_exposure_score,
       CASE WHEN fouling_exposure_score > 75 THEN 'Critical' WHEN fouling_exposure_score > 50 THEN 'High'
            WHEN fouling_exposure_score > 25 THEN 'Medium' WHEN fouling_exposure_score >= 0 THEN 'Low'
       END AS risk_category
FROM (
    SELECT *, max(exposure) OVER () AS largest
    FROM (
        SELECT *,
               if(avg_sst_celsius IS NULL, 1, greatest(0.5, least(1.5, 0.5 + avg_sst_celsius / 30))) AS sst_weight,
               if(avg_chl_mg_m3 IS NULL, 1, least(1.5, 1 + 0.2 * log10(greatest(avg_chl_mg_m3, 0.01)))) AS chl_weight,
               total_days_at_sea * sst_weight * chl_weight
                   + total_loitering_hrs / 24 * 0.5 + total_gap_hrs / 24 * 0.3 AS exposure
        FROM vessel_signals
    )
)
