-- uses: fresh_scores = build_scores(vessels: build_vessels, vessel_events: build_events)
SELECT * FROM fresh_scores
