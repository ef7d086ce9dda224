-- uses: build_voyages
-- Voyages, loitering and gaps that take time, from and until an instant in microseconds.
SELECT *
FROM (
    SELECT voyage_id, vessel_id, 'voyage' AS kind,
           epoch_us(port_departure_time) AS since, epoch_us(port_arrival_time) AS until
    FROM build_voyages
    UNION ALL
    SELECT NULL, vessel_id, event_type, epoch_us(start_time), epoch_us(end_time)
    FROM vessel_events
    WHERE event_type IN ('loitering', 'gap') AND vessel_id IS NOT NULL
)
WHERE until > since
