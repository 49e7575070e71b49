WITH sev AS (SELECT DISTINCT severity FROM incidents WHERE year BETWEEN 2016 AND 2019),
c AS (
  SELECT p.period, s.severity, CAST(count(i.id) AS BIGINT) AS n
  FROM periods p CROSS JOIN sev s
  LEFT JOIN incidents i ON i.severity = s.severity AND i.year BETWEEN p.y0 AND p.y1
  GROUP BY p.period, s.severity
),
sh AS (
  SELECT *, coalesce(CASE WHEN sum(n) OVER (PARTITION BY period) > 0 THEN n / sum(n) OVER (PARTITION BY period) END, 0.0) AS share
  FROM c
)
SELECT period, severity, n, share, CAST(severity AS VARCHAR) || ' (' || format('{:.2f}', round_even(share * 100, 2)) || '%)' AS label
FROM sh
