-- uses: build_environmental
SELECT count(*) AS n_voyages, count(sst_celsius) AS n_with_sst, count(chl_mg_m3) AS n_with_chl FROM build_environmental
