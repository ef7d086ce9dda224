SELECT event_type, count(*) AS n_events FROM vessel_events WHERE event_type IS NOT NULL GROUP BY ALL
