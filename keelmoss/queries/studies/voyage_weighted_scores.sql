-- uses: build_voyages, build_environmental, build_scores
WITH sailed AS (
    SELECT vessel_id, sum(
               days_at_sea
               * if(sst_celsius IS NULL, 1, greatest(0.5, least(1.5, 0.5 + sst_celsius / 30)))
               * if(chl_mg_m3 IS NULL, 1, least(1.5, 1 + 0.2 * log10(greatest(chl_mg_m3, 0.01))))
           ) AS weighted
    FROM build_voyages LEFT JOIN build_environmental USING (voyage_id, vessel_id)
    GROUP BY ALL
), exposed AS (
    SELECT *, coalesce(weighted, 0) AS weighted_days,
           weighted_days + total_loitering_hrs / 24 * 0.5 + total_gap_hrs / 24 * 0.3 AS exposure
    FROM build_scores LEFT JOIN sailed USING (vessel_id)
)
SELECT vessel_id, weighted_days,
       CASE WHEN largest > 0 THEN round_even(exposure / largest * 100 * 10, 0) / 10 ELSE 0 END AS voyage_weighted_score,
       CASE WHEN voyage_weighted_score > 75 THEN 'Critical' WHEN voyage_weighted_score > 50 THEN 'High'
            WHEN voyage_weighted_score > 25 THEN 'Medium' WHEN voyage_weighted_score >= 0 THEN 'Low'
       END AS voyage_weighted_category,
       fouling_exposure_score
FROM (SELECT *, max(exposure) OVER () AS largest FROM exposed)
