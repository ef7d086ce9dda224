-- uses: build_scores
SELECT count(*) AS n_vessels, nullif(corr(total_days_at_sea, fouling_exposure_score), 'NaN'::DOUBLE) AS correlation
FROM build_scores
