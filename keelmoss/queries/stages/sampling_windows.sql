-- uses: build_voyages, sampled_months
SELECT voyage_id, vessel_id,
       greatest(-89, least(89, (from_lat + to_lat) / 2)) AS mid_lat,
       greatest(-179, least(179, (from_lon + to_lon) / 2)) AS mid_lon,
       date_trunc('month', port_departure_time AT TIME ZONE 'UTC')::DATE AS departure_month,
       port_departure_time AS window_start, port_arrival_time AS window_end
FROM build_voyages
WHERE from_lat + from_lon + to_lat + to_lon + days_at_sea IS NOT NULL
  AND departure_month BETWEEN (SELECT first_month FROM sampled_months) AND (SELECT last_month FROM sampled_months)
