SELECT vessel_type_query, count(*) AS n_vessels, count(coalesce(imo, mmsi)) AS n_usable,
       count(*) / (SELECT count(*) FROM vessels) AS fleet_share
FROM vessels
GROUP BY vessel_type_query
