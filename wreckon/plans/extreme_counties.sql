WITH c AS (SELECT county, n FROM ca_rates WHERE period = '2016-2019'),
s AS (
  SELECT 'top' AS side, CAST(row_number() OVER (ORDER BY n DESC, county) AS INTEGER) AS position, county, n FROM c
  UNION ALL
  SELECT 'bottom', CAST(row_number() OVER (ORDER BY n ASC, county) AS INTEGER), county, n FROM c
),
pp AS (SELECT DISTINCT ON (county) county, lng, lat FROM place_points WHERE state = 'California')
SELECT s.side, s.position, s.county, s.n, pp.lng, pp.lat
FROM s LEFT JOIN pp ON pp.county = s.county WHERE s.position <= 3
