-- uses: too_fast = implausible_voyages(vessel_events: dedup_events)
SELECT vessel_id FROM too_fast SEMI JOIN vessels USING (vessel_id) GROUP BY ALL HAVING count(*) >= 5
