-- uses: timed_activity
WITH clipped AS (
    SELECT v.voyage_id, unnest([e.kind, 'either']) AS kind,
           greatest(e.since, v.since) AS since, least(e.until, v.until) AS until
    FROM timed_activity v JOIN timed_activity e ON e.vessel_id = v.vessel_id AND e.since < v.until AND e.until > v.since
    WHERE v.kind = 'voyage' AND e.kind <> 'voyage'
), newly_covered AS (
    SELECT voyage_id, kind, greatest(0, until - greatest(since, max(until) OVER earlier)) AS micros
    FROM clipped
    WINDOW earlier AS (PARTITION BY voyage_id, kind ORDER BY since ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT voyage_id, vessel_id, (until - since) / 3.6e9 AS voyage_hrs,
       sum(if(c.kind = 'loitering', micros, 0)) / 3.6e9 AS loitering_hrs,
       sum(if(c.kind = 'gap', micros, 0)) / 3.6e9 AS gap_hrs,
       (until - since - sum(if(c.kind = 'either', micros, 0))) / 3.6e9 AS underway_hrs
FROM timed_activity v LEFT JOIN newly_covered c USING (voyage_id)
WHERE v.kind = 'voyage'
GROUP BY voyage_id, vessel_id, since, until
