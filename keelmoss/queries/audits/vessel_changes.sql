-- uses: build_vessels
SELECT *
FROM (
    SELECT vessel_id,
           unnest(['imo', 'mmsi', 'ship_name', 'flag', 'call_sign', 'vessel_type_query']) AS field_name,
           unnest([s.imo, s.mmsi, s.ship_name, s.flag, s.call_sign, s.vessel_type_query]) AS old_value,
           unnest([f.imo, f.mmsi, f.ship_name, f.flag, f.call_sign, f.vessel_type_query]) AS new_value
    FROM vessels s JOIN build_vessels f USING (vessel_id)
)
WHERE old_value IS DISTINCT FROM new_value
