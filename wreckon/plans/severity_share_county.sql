WITH cs AS (SELECT DISTINCT county, severity FROM incidents WHERE year BETWEEN 2016 AND 2019),
c AS (
  SELECT cs.county, p.period, cs.severity, CAST(count(i.id) AS BIGINT) AS n
  FROM cs CROSS JOIN periods p
  LEFT JOIN incidents i ON i.county = cs.county AND i.severity = cs.severity AND i.year BETWEEN p.y0 AND p.y1
  GROUP BY cs.county, p.period, cs.severity
),
sh AS (
  SELECT *, coalesce(CASE WHEN sum(n) OVER (PARTITION BY county, period) > 0
                          THEN n / sum(n) OVER (PARTITION BY county, period) END, 0.0) AS share
  FROM c
)
SELECT county, period, severity, n, share,
       CAST(severity AS VARCHAR) || ' (' || format('{:.2f}', round_even(share * 100, 2)) || '%)' AS label
FROM sh
