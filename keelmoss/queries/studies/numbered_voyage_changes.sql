-- uses: voyage_history
SELECT row_number() OVER (ORDER BY change) AS voyage_id, * FROM voyage_history change
