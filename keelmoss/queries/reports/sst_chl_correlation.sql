-- uses: build_environmental
SELECT count(*) AS n_voyages, nullif(corr(sst_celsius, chl_mg_m3), 'NaN'::DOUBLE) AS correlation
FROM build_environmental
WHERE sst_celsius IS NOT NULL AND chl_mg_m3 IS NOT NULL
