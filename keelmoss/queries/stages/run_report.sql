-- uses: build_vessels, build_events, run_all_stages
-- uses: fresh_voyages = build_voyages(vessel_events: build_events)
-- uses: fresh_samples = build_environmental(vessel_events: build_events)
SELECT table_name, unnest(figures) AS figure, unnest(counts) AS value
FROM (
    SELECT 'vessels' AS table_name, ['n_rows', 'n_usable'] AS figures, [count(*), count(*) FILTER (usable)] AS counts
    FROM build_vessels
    UNION ALL
    SELECT 'events', ['n_rows'], [count(*)] FROM build_events
    UNION ALL
    SELECT 'voyages', ['n_rows', 'n_vessels', 'n_days_values'], [count(*), count(DISTINCT vessel_id), count(days_at_sea)]
    FROM fresh_voyages
    UNION ALL
    SELECT 'environmental', ['n_rows', 'n_with_sst', 'n_with_chl'], [count(*), count(sst_celsius), count(chl_mg_m3)]
    FROM fresh_samples
    UNION ALL
    SELECT 'vessel_scores', ['n_rows', 'n_low', 'n_medium', 'n_high', 'n_critical'], [
        count(*), count(*) FILTER (risk_category = 'Low'), count(*) FILTER (risk_category = 'Medium'),
        count(*) FILTER (risk_category = 'High'), count(*) FILTER (risk_category = 'Critical')
    ]
    FROM run_all_stages
)
