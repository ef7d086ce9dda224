-- uses: encounter_pairs, build_scores
WITH RECURSIVE links AS (
    SELECT unnest([vessel_a, vessel_b]) AS near, unnest([vessel_b, vessel_a]) AS far FROM encounter_pairs
), connected AS (
    SELECT DISTINCT near AS vessel_id, near AS other FROM links
    UNION
    SELECT vessel_id, far FROM connected JOIN links ON near = other
), distances(vessel_id, hops) USING KEY (vessel_id) AS (
    SELECT vessel_id, 0 FROM build_scores WHERE risk_category = 'Critical'
    UNION ALL
    SELECT DISTINCT far, hops + 1
    FROM distances JOIN links ON near = vessel_id
    WHERE far NOT IN (SELECT vessel_id FROM recurring.distances)
)
SELECT vessel_id, min(other) AS group_id, count(*) AS group_size, hops AS hops_to_critical
FROM connected LEFT JOIN distances USING (vessel_id)
GROUP BY ALL
