-- uses: load_ocean_grids
WITH loitering AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, vessel_id, lat, lon,
           (epoch_us(end_time) - epoch_us(start_time)) / 3.6e9 AS hrs,
           generate_series(epoch_us(start_time) // 86400000000, epoch_us(end_time) // 86400000000) AS days
    FROM vessel_events
    WHERE event_type = 'loitering' AND vessel_id IS NOT NULL AND end_time > start_time
      AND abs(lat) <= 90 AND abs(lon) <= 180
), temperatures AS (
    SELECT serial, avg(cell_value) - 273.15 AS celsius
    FROM (SELECT *, unnest(days) AS day FROM loitering) JOIN load_ocean_grids ON epoch_us(obs_time) // 86400000000 = day
    WHERE variable_name = 'analysed_sst'
      AND latitude BETWEEN lat - 2 AND lat + 2 AND longitude BETWEEN lon - 2 AND lon + 2
    GROUP BY ALL
)
SELECT vessel_id, sum(hrs) AS loitering_hrs, sum(if(celsius IS NULL, 0, hrs)) AS sampled_hrs,
       sum(if(celsius >= 20, hrs, 0)) AS warm_hrs, sum(celsius * hrs) / sampled_hrs AS avg_sst_celsius
FROM loitering LEFT JOIN temperatures USING (serial)
GROUP BY vessel_id
