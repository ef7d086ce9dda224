-- uses: build_voyages, build_environmental, build_scores
SELECT child_table, 'vessel_id' AS child_column, vessel_id AS key_value, count(*) AS n_rows
FROM (
    SELECT 'events' AS child_table, vessel_id FROM vessel_events
    UNION ALL SELECT 'voyages', vessel_id FROM build_voyages
    UNION ALL SELECT 'environmental', vessel_id FROM build_environmental
    UNION ALL SELECT 'vessel_scores', vessel_id FROM build_scores
) ANTI JOIN vessels USING (vessel_id)
WHERE vessel_id IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 'environmental', 'voyage_id', voyage_id::VARCHAR, count(*)
FROM build_environmental ANTI JOIN build_voyages USING (voyage_id)
GROUP BY ALL
