-- Each entry of the readable search pages, with its current registry and self-reported records.
SELECT page_id, query_type, query_flag, entry_index::INT AS entry_index,
       entry -> '$.registryInfo[0]' AS registry,
       entry -> '$.selfReportedInfo[0]' AS reported,
       coalesce(nullif(entry ->> '$.selfReportedInfo[0].id', ''),
                entry ->> '$.combinedSourcesInfo[0].vesselId') AS vessel_id
FROM (
    SELECT page_id, query_type, query_flag, unnest(entries) AS entry, generate_subscripts(entries, 1) - 1 AS entry_index
    FROM (
        SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.entries[*]') END AS entries
        FROM vessel_pages
        WHERE http_status = 200
    )
)
