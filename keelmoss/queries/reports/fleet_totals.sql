-- uses: build_scores
SELECT count(*) AS n_vessels, coalesce(sum(COLUMNS('^(total_.*)$')), 0) AS '\1',
       avg(fouling_exposure_score) AS avg_score,
       CASE WHEN avg_score > 75 THEN 'Critical' WHEN avg_score > 50 THEN 'High'
            WHEN avg_score > 25 THEN 'Medium' WHEN avg_score >= 0 THEN 'Low'
       END AS avg_risk_category
FROM build_scores
