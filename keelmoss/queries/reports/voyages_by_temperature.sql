-- uses: build_environmental
SELECT (floor(sst_celsius / 5) * 5)::INT AS bin_celsius, count(*) AS n_voyages,
       count(*) / sum(count(*)) OVER () AS voyage_share
FROM build_environmental
WHERE sst_celsius IS NOT NULL
GROUP BY bin_celsius
