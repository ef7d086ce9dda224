-- uses: build_voyages, build_environmental, build_scores
SELECT vessel_id, fouling_exposure_score, risk_category,
       sum(if(sst_celsius IS NULL, 0, days_at_sea)) / nullif(sum(days_at_sea), 0) AS sst_day_share,
       sum(if(chl_mg_m3 IS NULL, 0, days_at_sea)) / nullif(sum(days_at_sea), 0) AS chl_day_share,
       count(voyage_id) - count(days_at_sea) AS n_untimed_voyages
FROM build_scores
LEFT JOIN (FROM build_voyages LEFT JOIN build_environmental USING (voyage_id, vessel_id)) USING (vessel_id)
GROUP BY ALL
