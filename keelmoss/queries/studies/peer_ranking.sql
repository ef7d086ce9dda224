-- uses: build_scores
SELECT vessel_id, vessel_type_query, fouling_exposure_score,
       rank() OVER (ORDER BY fouling_exposure_score DESC) AS fleet_rank,
       rank() OVER (PARTITION BY vessel_type_query ORDER BY fouling_exposure_score DESC) AS type_rank,
       cume_dist() OVER (PARTITION BY vessel_type_query ORDER BY fouling_exposure_score) AS type_percentile,
       median(fouling_exposure_score) OVER (PARTITION BY vessel_type_query) AS type_median_score
FROM build_scores JOIN vessels USING (vessel_id)
