SELECT TIMESTAMPTZ '2025-07-01 00:00:00Z' AS first_instant
