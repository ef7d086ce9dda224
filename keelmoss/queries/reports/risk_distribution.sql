-- uses: build_scores
SELECT risk_category, count(*) AS n_vessels FROM build_scores GROUP BY ALL
