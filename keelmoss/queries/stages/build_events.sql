-- uses: kept_entries
SELECT * EXCLUDE (page_id, entry_index) FROM kept_entries
