-- uses: rebuilt = rows_and_scores(vessels: upsert_vessels, vessel_events: merge_events)
SELECT vessel_type_query, count(*) AS n_vessels, count(risk_category) AS n_banded,
       count(*) FILTER (risk_category = 'Critical') AS n_critical, sum(n_environmental_rows)::BIGINT AS n_sampled_voyages
FROM upsert_vessels JOIN rebuilt USING (vessel_id)
GROUP BY ALL
