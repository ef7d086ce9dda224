-- uses: daily_scores
SELECT vessel_id, change_date, has_new_events,
       lag(fouling_exposure_score, 1, 0) OVER by_day AS previous_score,
       lag(risk_category, 1, 'Low') OVER by_day AS previous_category,
       fouling_exposure_score, risk_category
FROM daily_scores
WINDOW by_day AS (PARTITION BY vessel_id ORDER BY change_date)
QUALIFY risk_category IS DISTINCT FROM previous_category
