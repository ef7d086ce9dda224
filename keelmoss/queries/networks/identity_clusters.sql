WITH RECURSIVE numbers AS (
    SELECT vessel_id, unnest(['imo', 'mmsi']) AS kind, unnest([imo, mmsi]) AS number FROM vessels
), links AS (
    SELECT a.vessel_id AS near, b.vessel_id AS far
    FROM numbers a JOIN numbers b USING (kind, number)
    WHERE trim(number, '0') <> ''
), connected AS (
    SELECT vessel_id, vessel_id AS other FROM vessels
    UNION
    SELECT vessel_id, far FROM connected JOIN links ON near = other
)
SELECT vessel_id, min(other) AS hull_id, count(*) AS n_identities FROM connected GROUP BY ALL
