-- uses: build_voyages
SELECT *
FROM build_voyages
WHERE days_at_sea IS NOT NULL
  AND abs(from_lat) <= 90 AND abs(to_lat) <= 90 AND abs(from_lon) <= 180 AND abs(to_lon) <= 180
