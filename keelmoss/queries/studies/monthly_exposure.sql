-- uses: timed_activity
WITH months AS (
    SELECT opens::DATE AS exposure_month,
           epoch_us(opens) AS first_micro, epoch_us(opens + INTERVAL 1 MONTH) AS end_micro
    FROM generate_series(TIMESTAMP '2025-07-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH) AS calendar(opens)
), totals AS (
    SELECT vessel_id, exposure_month,
           sum(if(kind = 'voyage', micros, 0)) / 8.64e10 AS sea_days,
           sum(if(kind = 'loitering', micros, 0)) / 3.6e9 AS loitering_hrs,
           sum(if(kind = 'gap', micros, 0)) / 3.6e9 AS gap_hrs,
           sea_days + loitering_hrs / 24 * 0.5 + gap_hrs / 24 * 0.3 AS exposure_days
    FROM (
        SELECT *, least(until, end_micro) - greatest(since, first_micro) AS micros
        FROM timed_activity JOIN months ON since < end_micro AND until > first_micro
    )
    GROUP BY vessel_id, exposure_month
)
SELECT *, sum(exposure_days) OVER (PARTITION BY vessel_id ORDER BY exposure_month) AS cumulative_exposure_days
FROM totals
