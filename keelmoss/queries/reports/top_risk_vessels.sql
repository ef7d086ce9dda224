-- uses: build_scores
SELECT row_number() OVER (ORDER BY fouling_exposure_score DESC, vessel_id)::INT AS score_rank,
       vessel_id, ship_name, flag, vessel_type_query,
       total_days_at_sea, avg_sst_celsius, avg_chl_mg_m3, fouling_exposure_score, risk_category
FROM build_scores JOIN vessels USING (vessel_id)
QUALIFY score_rank <= 10
