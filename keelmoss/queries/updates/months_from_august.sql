SELECT DATE '2025-08-01' AS first_month, DATE '2025-12-01' AS last_month
