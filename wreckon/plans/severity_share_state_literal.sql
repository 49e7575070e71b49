WITH sev AS (SELECT DISTINCT severity FROM incidents WHERE year BETWEEN 2016 AND 2019),
yc AS (
  SELECT p.period, s.severity, CAST(nullif(count(i.id), 0) AS BIGINT) AS n
  FROM periods p CROSS JOIN sev s
  LEFT JOIN incidents i ON i.severity = s.severity AND i.year = p.y0
  WHERE p.y0 = p.y1
  GROUP BY p.period, s.severity
),
tc AS (
  SELECT '2016-2019' AS period, severity, CASE WHEN count(n) = 4 THEN CAST(sum(n) AS BIGINT) END AS n
  FROM yc GROUP BY severity
),
c AS (SELECT * FROM yc UNION ALL SELECT * FROM tc),
sh AS (
  SELECT *, CASE WHEN count(n) OVER (PARTITION BY period) = count(*) OVER (PARTITION BY period)
                 THEN n / sum(n) OVER (PARTITION BY period) END AS share
  FROM c
)
SELECT period, severity, n, share,
       CASE WHEN share IS NOT NULL THEN CAST(severity AS VARCHAR) || ' (' || format('{:.2f}', round_even(share * 100, 2)) || '%)' END AS label
FROM sh
