-- uses: flatten_vessels, flatten_events
SELECT table_name, key_value, count(*) AS n_rows
FROM (
    SELECT 'vessels' AS table_name, vessel_id AS key_value FROM vessels
    UNION ALL SELECT 'vessel_events', event_id FROM vessel_events
    UNION ALL SELECT 'vessel_pages', vessel_id FROM flatten_vessels
    UNION ALL SELECT 'event_pages', event_id FROM flatten_events
)
GROUP BY ALL
HAVING count(*) > 1 OR key_value IS NULL
