-- uses: search_entries
SELECT query_type, query_flag,
       row_number() OVER (PARTITION BY query_type, query_flag ORDER BY page_id, entry_index)::INT AS result_rank,
       page_id, entry_index, vessel_id
FROM search_entries SEMI JOIN search_scope USING (query_type, query_flag)
QUALIFY result_rank <= 50
