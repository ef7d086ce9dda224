-- uses: dedup_events, kept_entries
WITH feeds AS (
    SELECT unnest(['PORT_VISIT', 'LOITERING', 'ENCOUNTER', 'GAP']) AS feed, unnest([1, 2, 3, 4]) AS turn
), delivered AS (
    SELECT event_id, list(turn) AS turns, min(turn) AS first_turn
    FROM (
        SELECT event_id, 0 AS turn FROM dedup_events
        UNION
        SELECT event_id, turn FROM kept_entries JOIN event_pages USING (page_id) JOIN feeds USING (feed)
    )
    WHERE event_id IS NOT NULL
    GROUP BY ALL
)
SELECT feed, count(*) FILTER (first_turn = turn) AS n_inserted,
       count(*) FILTER (first_turn < turn AND list_contains(turns, turn)) AS n_replaced,
       count(*) FILTER (NOT list_contains(turns, turn)) AS n_kept
FROM feeds LEFT JOIN delivered ON first_turn <= turn
GROUP BY ALL
