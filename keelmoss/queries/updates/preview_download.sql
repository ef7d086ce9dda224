-- uses: upsert_vessels, merge_events, dedup_events, pending_voyage_changes
-- uses: previous = build_scores(vessel_events: dedup_events)
-- uses: merged = build_scores(vessels: upsert_vessels, vessel_events: merge_events)
WITH event_changes AS (
    SELECT * EXCLUDE (step), sum(step) AS n_change
    FROM (
        SELECT * EXCLUDE (outcome), 1 AS step FROM merge_events
        UNION ALL
        SELECT * EXCLUDE (loaded_at, n_deliveries), -1 FROM dedup_events
    )
    GROUP BY ALL
)
SELECT vessel_id,
       coalesce(e.added, 0)::BIGINT AS n_events_added, coalesce(e.withdrawn, 0)::BIGINT AS n_events_withdrawn,
       coalesce(v.added, 0)::BIGINT AS n_voyages_added, coalesce(v.withdrawn, 0)::BIGINT AS n_voyages_withdrawn,
       previous.fouling_exposure_score AS previous_score, previous.risk_category AS previous_category,
       merged.fouling_exposure_score, merged.risk_category
FROM upsert_vessels
LEFT JOIN (
    SELECT vessel_id, sum(greatest(n_change, 0)) AS added, sum(greatest(-n_change, 0)) AS withdrawn
    FROM event_changes GROUP BY ALL
) e USING (vessel_id)
LEFT JOIN (
    SELECT vessel_id, sum(greatest(n_change, 0)) AS added, sum(greatest(-n_change, 0)) AS withdrawn
    FROM pending_voyage_changes GROUP BY ALL
) v USING (vessel_id)
LEFT JOIN previous USING (vessel_id)
LEFT JOIN merged USING (vessel_id)
