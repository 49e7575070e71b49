SELECT county, hour, severity, n, n / sum(n) OVER (PARTITION BY county, hour) AS share
FROM (
  SELECT county, hour, severity, CAST(count(*) AS BIGINT) AS n
  FROM incidents WHERE year BETWEEN 2016 AND 2019 GROUP BY county, hour, severity
)
