-- uses: voyage_history
SELECT arrival_month, days_waited, sum(known)::BIGINT AS n_known,
       sum(greatest(later, 0))::BIGINT AS n_added_later, sum(greatest(-later, 0))::BIGINT AS n_withdrawn_later,
       coalesce(sum(known * days_at_sea::DECIMAL(12, 2)), 0)::DOUBLE AS known_days,
       coalesce(sum(later * days_at_sea::DECIMAL(12, 2)), 0)::DOUBLE AS restated_days
FROM (
    SELECT * EXCLUDE (change_date, n_change),
           sum(if(change_date <= last_day(arrival_month) + days_waited, n_change, 0))::BIGINT AS known,
           sum(if(change_date > last_day(arrival_month) + days_waited, n_change, 0))::BIGINT AS later
    FROM (
        SELECT *, date_trunc('month', port_arrival_time AT TIME ZONE 'UTC')::DATE AS arrival_month,
               unnest([0, 3, 7, 14, 30]) AS days_waited
        FROM voyage_history
        WHERE port_arrival_time IS NOT NULL
    )
    GROUP BY ALL
)
GROUP BY ALL
