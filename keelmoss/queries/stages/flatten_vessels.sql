-- uses: search_entries
SELECT page_id, entry_index, query_flag, vessel_id,
       coalesce(nullif(registry ->> 'imo', ''), reported ->> 'imo') AS imo,
       coalesce(nullif(registry ->> 'ssvid', ''), reported ->> 'ssvid') AS mmsi,
       coalesce(nullif(registry ->> 'shipname', ''), reported ->> 'shipname') AS ship_name,
       coalesce(nullif(registry ->> 'flag', ''), reported ->> 'flag') AS flag,
       coalesce(nullif(registry ->> 'callsign', ''), reported ->> 'callsign') AS call_sign,
       query_type AS vessel_type_query,
       registry ->> '$.geartypes[0]' AS vessel_type_gfw,
       (registry ->> 'lengthM')::DOUBLE AS length_m,
       (registry ->> 'tonnageGt')::DOUBLE AS tonnage_gt,
       coalesce(nullif(registry ->> 'transmissionDateFrom', ''), reported ->> 'transmissionDateFrom') AS tx_date_from,
       coalesce(nullif(registry ->> 'transmissionDateTo', ''), reported ->> 'transmissionDateTo') AS tx_date_to
FROM search_entries
