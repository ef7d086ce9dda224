-- uses: stored_voyages = build_voyages(vessel_events: dedup_events)
-- uses: merged_voyages = build_voyages(vessel_events: merge_events)
SELECT * EXCLUDE (voyage_id, step), sum(step)::BIGINT AS n_change
FROM (SELECT *, 1 AS step FROM merged_voyages UNION ALL SELECT *, -1 FROM stored_voyages)
GROUP BY ALL
HAVING n_change <> 0
