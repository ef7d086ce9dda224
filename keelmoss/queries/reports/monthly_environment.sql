-- uses: build_environmental
SELECT date_trunc('month', start_date)::DATE AS departure_month, count(*) AS n_voyages,
       avg(sst_celsius) AS avg_sst_celsius, avg(chl_mg_m3) AS avg_chl_mg_m3
FROM build_environmental
GROUP BY ALL
