-- uses: numbered_voyage_changes
-- uses: samples = build_environmental(build_voyages: numbered_voyage_changes)
WITH facts AS (
    FROM (
        SELECT vessel_id, change_date, n_change, days_at_sea::DECIMAL(18, 2) AS sailed,
               sst_celsius::DECIMAL(18, 3) AS sst, chl_mg_m3::DECIMAL(18, 4) AS chl
        FROM numbered_voyage_changes LEFT JOIN samples USING (voyage_id, vessel_id)
        UNION ALL BY NAME
        SELECT vessel_id, (loaded_at AT TIME ZONE 'UTC')::DATE AS change_date, event_type,
               printf('%.2f', (epoch_us(end_time) - epoch_us(start_time)) / 1e6 / 3600)::DECIMAL(18, 2) AS hrs
        FROM vessel_events
        WHERE event_type IN ('loitering', 'gap')
    )
    WHERE vessel_id IN (SELECT vessel_id FROM vessels WHERE imo IS NOT NULL OR mmsi IS NOT NULL)
), signals AS (
    SELECT vessel_id, as_of, max(change_date) = as_of AS has_new_events,
           coalesce(sum(sailed * n_change), 0)::DOUBLE AS days,
           coalesce(sum(hrs) FILTER (event_type = 'loitering'), 0)::DOUBLE AS loitered,
           coalesce(sum(hrs) FILTER (event_type = 'gap'), 0)::DOUBLE AS silent,
           sum(sst * n_change)::DOUBLE / nullif(sum(n_change) FILTER (sst IS NOT NULL), 0) AS mean_sst,
           sum(chl * n_change)::DOUBLE / nullif(sum(n_change) FILTER (chl IS NOT NULL), 0) AS mean_chl
    FROM facts JOIN (SELECT DISTINCT change_date AS as_of FROM facts) ON change_date <= as_of
    GROUP BY vessel_id, as_of
), exposed AS (
    SELECT *, days * if(mean_sst IS NULL, 1, greatest(0.5, least(1.5, 0.5 + mean_sst / 30)))
                   * if(mean_chl IS NULL, 1, least(1.5, 1 + 0.2 * log10(greatest(mean_chl, 0.01))))
              + loitered / 24 * 0.5 + silent / 24 * 0.3 AS exposure
    FROM signals
)
SELECT vessel_id, as_of AS change_date, has_new_events, exposure,
       if(largest > 0, round_even(exposure / largest * 100 * 10, 0) / 10, 0) AS fouling_exposure_score,
       CASE WHEN fouling_exposure_score > 75 THEN 'Critical' WHEN fouling_exposure_score > 50 THEN 'High'
            WHEN fouling_exposure_score > 25 THEN 'Medium' WHEN fouling_exposure_score >= 0 THEN 'Low'
       END AS risk_category
FROM (SELECT *, max(exposure) OVER (PARTITION BY as_of) AS largest FROM exposed)
