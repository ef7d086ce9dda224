WITH visits AS (
    SELECT vessel_id, start_time, max(end_time) AS end_time, count(*) AS n
    FROM vessel_events
    WHERE event_type = 'port_visit' AND vessel_id IS NOT NULL AND end_time >= start_time
    GROUP BY ALL
), marked AS (
    SELECT *, coalesce(start_time > max(end_time) OVER earlier, true) AS opens
    FROM visits
    WINDOW earlier AS (PARTITION BY vessel_id ORDER BY start_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT vessel_id, min(start_time) AS stay_start, max(end_time) AS stay_end,
       (epoch_us(stay_end) - epoch_us(stay_start)) / 3.6e9 AS stay_hrs, sum(n)::BIGINT AS n_visits
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY vessel_id ORDER BY start_time) AS stay FROM marked)
GROUP BY vessel_id, stay
