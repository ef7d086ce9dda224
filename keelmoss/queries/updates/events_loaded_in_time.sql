SELECT * FROM vessel_events WHERE loaded_at < TIMESTAMPTZ '2026-01-01 00:00:00Z'
