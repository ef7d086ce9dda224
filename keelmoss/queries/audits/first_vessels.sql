SELECT vessel_id, ship_name,
       (SELECT count(*) FROM vessel_events e
        WHERE e.vessel_id = v.vessel_id AND event_type = 'port_visit') AS n_port_visits
FROM vessels v
ORDER BY vessel_id
LIMIT 2
