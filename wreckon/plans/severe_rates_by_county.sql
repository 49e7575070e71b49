WITH s AS (
  SELECT c.county, p.period, CAST(count(i.id) AS BIGINT) AS n,
         CAST(count(i.id) FILTER (WHERE i.severity IN (3, 4)) AS BIGINT) AS severe_n
  FROM (SELECT DISTINCT county FROM incidents WHERE year BETWEEN 2016 AND 2019) c
  CROSS JOIN periods p
  LEFT JOIN incidents i ON i.county = c.county AND i.year BETWEEN p.y0 AND p.y1
  GROUP BY c.county, p.period
), r AS (
  SELECT s.*, CASE WHEN n > 0 THEN severe_n / n END AS severe_share,
         CASE WHEN ph.population <> 0 THEN severe_n * 1e3 / ph.population END AS severe_rate
  FROM s LEFT JOIN pop_half ph ON ph.state = 'CA' AND ph.county = s.county
)
SELECT county, period, n, severe_n, severe_share, severe_rate,
       CASE WHEN severe_rate IS NOT NULL THEN
         CAST(dense_rank() OVER (PARTITION BY period ORDER BY severe_rate DESC NULLS LAST) AS INTEGER) END AS severe_rank
FROM r
