-- uses: build_voyages, build_environmental
SELECT vessel_id, coalesce(sailed, 0) AS total_days_at_sea, coalesce(n, 0) AS n_voyages,
       coalesce(sailed / n, 0) AS avg_days_per_voyage,
       coalesce(loitered, 0) AS total_loitering_hrs, coalesce(silent, 0) AS total_gap_hrs,
       avg_sst_celsius, avg_chl_mg_m3
FROM vessels
LEFT JOIN (
    SELECT vessel_id, sum(days_at_sea::DECIMAL(18, 2))::DOUBLE AS sailed, count(days_at_sea) AS n
    FROM build_voyages GROUP BY ALL
) USING (vessel_id)
LEFT JOIN (
    SELECT vessel_id, sum(hrs) FILTER (event_type = 'loitering')::DOUBLE AS loitered,
           sum(hrs) FILTER (event_type = 'gap')::DOUBLE AS silent
    FROM (
        SELECT *, printf('%.2f', (epoch_us(end_time) - epoch_us(start_time)) / 1e6 / 3600)::DECIMAL(18, 2) AS hrs
        FROM vessel_events
    ) GROUP BY ALL
) USING (vessel_id)
LEFT JOIN (
    SELECT vessel_id, avg(sst_celsius) AS avg_sst_celsius, avg(chl_mg_m3) AS avg_chl_mg_m3
    FROM build_environmental GROUP BY ALL
) USING (vessel_id)
WHERE imo IS NOT NULL OR mmsi IS NOT NULL
