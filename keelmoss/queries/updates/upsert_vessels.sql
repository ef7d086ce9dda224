-- uses: build_vessels
SELECT *, if(vessel_id IN (SELECT vessel_id FROM vessels), 'replaced', 'inserted') AS outcome FROM build_vessels
UNION ALL
SELECT * EXCLUDE (loaded_at), imo IS NOT NULL OR mmsi IS NOT NULL, 'kept'
FROM vessels ANTI JOIN build_vessels USING (vessel_id)
