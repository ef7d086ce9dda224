-- uses: build_scores
SELECT ['type_flag', 'type', 'flag', 'fleet'][grouping(vessel_type_query, flag) + 1] AS group_level,
       vessel_type_query, flag, count(*) AS n_vessels, count(*) FILTER (risk_category = 'Critical') AS n_critical,
       avg(fouling_exposure_score) AS avg_score, max(fouling_exposure_score) AS max_score
FROM build_scores JOIN vessels USING (vessel_id)
GROUP BY CUBE (vessel_type_query, flag)
HAVING count(*) > 0
