-- Every vessel with its rows in the other tables, their earliest dates, and its score if it has one.
-- uses: rows_and_scores
SELECT vessel_id, n_event_rows, n_voyage_rows, n_environmental_rows, first_event_end, first_sample_date,
       fouling_exposure_score, risk_category
FROM rows_and_scores
LEFT JOIN (SELECT vessel_id, min(end_time) AS first_event_end FROM vessel_events GROUP BY ALL) USING (vessel_id)
LEFT JOIN (SELECT vessel_id, min(start_date) AS first_sample_date FROM build_environmental GROUP BY ALL) USING (vessel_id)
