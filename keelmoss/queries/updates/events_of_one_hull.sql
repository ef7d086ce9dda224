-- uses: shared_identities, dedup_events
FROM dedup_events ANTI JOIN shared_identities USING (vessel_id)
