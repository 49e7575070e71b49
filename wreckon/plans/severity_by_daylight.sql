WITH base AS (
  SELECT i.county, l.sunrise_sunset AS daylight, i.severity
  FROM incidents i JOIN latest l ON l.state = i.state AND l.id = i.id
  WHERE i.year BETWEEN 2016 AND 2019
), c AS (SELECT county, daylight, severity, CAST(count(*) AS BIGINT) AS n FROM base GROUP BY ALL)
SELECT county, daylight, severity, n, n / sum(n) OVER (PARTITION BY county, daylight) AS share FROM c
