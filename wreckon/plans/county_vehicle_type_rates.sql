WITH c AS (SELECT county, CAST(count(*) AS BIGINT) AS n FROM incidents WHERE year BETWEEN 2016 AND 2019 GROUP BY county),
v AS (
  SELECT county, 'autos' AS vehicle_type, autos AS vehicles FROM vehicles_clean WHERE state = 'CA'
  UNION ALL SELECT county, 'trucks', trucks FROM vehicles_clean WHERE state = 'CA'
  UNION ALL SELECT county, 'trailers', trlrs FROM vehicles_clean WHERE state = 'CA'
  UNION ALL SELECT county, 'other', misc FROM vehicles_clean WHERE state = 'CA'
)
SELECT c.county, t.vehicle_type, c.n, v.vehicles, CASE WHEN v.vehicles <> 0 THEN c.n * 1e3 / v.vehicles END AS rate
FROM c CROSS JOIN (VALUES ('autos'), ('trucks'), ('trailers'), ('other')) AS t(vehicle_type)
LEFT JOIN v ON v.county = c.county AND v.vehicle_type = t.vehicle_type
