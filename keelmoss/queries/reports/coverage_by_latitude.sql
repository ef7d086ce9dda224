-- uses: build_environmental
SELECT (floor(mid_lat / 10) * 10)::INT AS lat_band, date_trunc('month', start_date)::DATE AS departure_month,
       count(*) AS n_voyages, count(sst_celsius) AS n_with_sst, count(chl_mg_m3) AS n_with_chl
FROM build_environmental
GROUP BY ALL
