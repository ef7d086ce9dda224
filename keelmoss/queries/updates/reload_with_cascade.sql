-- uses: build_voyages, build_environmental, build_scores
SELECT phase::INT AS phase, table_name, if(phase BETWEEN 2 AND last_filled_phase, n_loaded, 0) AS n_rows
FROM (
    SELECT *, unnest([1, 2, 3, 4, 5]) AS phase
    FROM (
        SELECT 'vessels' AS table_name, 5 AS last_filled_phase, count(*) AS n_loaded FROM vessels
        UNION ALL SELECT 'events', 4, count(*) FROM vessel_events
        UNION ALL SELECT 'voyages', 4, count(*) FROM build_voyages
        UNION ALL SELECT 'environmental', 3, count(*) FROM build_environmental
        UNION ALL SELECT 'vessel_scores', 4, count(*) FROM build_scores
    )
)
