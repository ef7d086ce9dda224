SELECT request_id, feed, count(*) AS n_pages, count(*) FILTER (page IS NULL) AS n_bad_pages,
       count(page) FILTER (NOT stands) AS n_repeated_pages,
       max(coalesce((page ->> 'total')::BIGINT, 0)) FILTER (stands) AS expected_entries,
       coalesce(sum(json_array_length(page, '$.entries')) FILTER (stands), 0)::BIGINT AS received_entries,
       coalesce(received_entries >= expected_entries, false) AS is_complete
FROM (
    SELECT *,
           page_id = max(page_id) FILTER (page IS NOT NULL) OVER (PARTITION BY request_id, feed, page_offset) AS stands
    FROM (
        SELECT *, CASE WHEN http_status = 200 AND json_valid(body)
                       THEN if(json_type(body) = 'OBJECT', body, NULL) END AS page
        FROM event_pages
    )
)
GROUP BY request_id, feed
