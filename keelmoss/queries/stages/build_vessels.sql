-- uses: flatten_vessels, window_start
SELECT * EXCLUDE (page_id, entry_index, query_flag), imo IS NOT NULL OR mmsi IS NOT NULL AS usable
FROM (
    SELECT v.*
    FROM flatten_vessels v JOIN search_scope s ON s.query_type = v.vessel_type_query AND s.query_flag = v.query_flag
    WHERE vessel_id <> ''
    QUALIFY row_number() OVER (PARTITION BY vessel_id ORDER BY search_rank, page_id, entry_index) = 1
)
WHERE coalesce(try_cast(tx_date_to AS TIMESTAMPTZ) >= (FROM window_start), true)
