-- uses: search_entries
SELECT query_type, query_flag, coalesce(COLUMNS('^(n_.*)$'), 0) AS '\1'
FROM search_scope
LEFT JOIN (
    SELECT query_type, query_flag, count(*) AS n_pages, count(*) FILTER (http_status <> 200) AS n_failed,
           count(*) FILTER (
               http_status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) END) IS DISTINCT FROM 'OBJECT'
           ) AS n_unreadable
    FROM vessel_pages GROUP BY ALL
) USING (query_type, query_flag)
LEFT JOIN (
    SELECT query_type, query_flag, count(*) AS n_entries, count(DISTINCT nullif(vessel_id, '')) AS n_vessels
    FROM search_entries GROUP BY ALL
) USING (query_type, query_flag)
