-- uses: build_voyages, build_environmental
SELECT from_eez, to_eez, count(*) AS n_voyages, count(DISTINCT vessel_id) AS n_vessels,
       sum(days_at_sea) AS total_days, median(days_at_sea) AS median_days,
       avg(sst_celsius) AS avg_sst_celsius, avg(chl_mg_m3) AS avg_chl_mg_m3
FROM build_voyages LEFT JOIN build_environmental USING (voyage_id, vessel_id)
GROUP BY ALL
