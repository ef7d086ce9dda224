-- uses: search_entries
SELECT page_id, entry_index, field_name, vessel_id,
       registry ->> field_name AS registry_value, reported ->> field_name AS reported_value
FROM (SELECT *, unnest(['imo', 'ssvid', 'shipname', 'flag', 'callsign']) AS field_name FROM search_entries)
WHERE nullif(upper(trim(registry_value, ' ')), '') <> nullif(upper(trim(reported_value, ' ')), '')
