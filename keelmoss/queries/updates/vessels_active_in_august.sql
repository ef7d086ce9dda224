FROM vessels WHERE coalesce(try_cast(tx_date_to AS TIMESTAMPTZ) >= TIMESTAMPTZ '2025-08-01 00:00:00Z', true)
