-- uses: shared_identities
FROM vessels ANTI JOIN shared_identities USING (vessel_id)
