-- uses: dedup_events, kept_entries
WITH batch AS (
    SELECT * EXCLUDE (page_id, entry_index, duration_hrs)
    FROM kept_entries
    WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY page_id DESC, entry_index DESC) = 1
)
SELECT *, if(event_id IN (SELECT event_id FROM dedup_events), 'replaced', 'inserted') AS outcome FROM batch
UNION ALL
SELECT * EXCLUDE (loaded_at, n_deliveries), 'kept' FROM dedup_events ANTI JOIN batch USING (event_id)
