-- uses: build_scores
WITH settings AS (
    SELECT *, unnest([0.1, 0.3, 0.5]::DOUBLE[]) AS gap_weight
    FROM (SELECT unnest([0.25, 0.5, 0.75]::DOUBLE[]) AS loitering_weight)
), trials AS (
    SELECT *, total_days_at_sea * sst_weight * chl_weight
                  + total_loitering_hrs / 24 * loitering_weight + total_gap_hrs / 24 * gap_weight AS exposure
    FROM (SELECT *, unnest((SELECT list(settings) FROM settings), recursive := true) FROM build_scores)
), rescored AS (
    SELECT *, CASE WHEN largest > 0 THEN round_even(exposure / largest * 100 * 10, 0) / 10 ELSE 0 END AS score,
           CASE WHEN score > 75 THEN 'Critical' WHEN score > 50 THEN 'High'
                WHEN score > 25 THEN 'Medium' WHEN score >= 0 THEN 'Low' END AS band
    FROM (SELECT *, max(exposure) OVER (PARTITION BY loitering_weight, gap_weight) AS largest FROM trials)
)
SELECT loitering_weight, gap_weight, avg(score) AS avg_score, count(*) FILTER (band = 'Critical') AS n_critical,
       count(*) FILTER (band IS DISTINCT FROM risk_category) AS n_band_changes
FROM settings LEFT JOIN rescored USING (loitering_weight, gap_weight)
GROUP BY ALL
