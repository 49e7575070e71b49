WITH d AS (
  SELECT 'day' AS kind, day AS category,
         CAST(list_position(['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'], day) AS INTEGER) AS ordinal,
         count(*) AS n, count(DISTINCT date) AS days
  FROM incidents WHERE year BETWEEN 2016 AND 2019 GROUP BY year, day
  UNION ALL
  SELECT 'day_type', day_type, CAST(list_position(['Weekday','Weekend','Public Holiday'], day_type) AS INTEGER),
         count(*), count(DISTINCT date)
  FROM incidents WHERE year BETWEEN 2016 AND 2019 GROUP BY year, day_type
)
SELECT kind, category, ordinal, CAST(sum(n) AS BIGINT) AS n, CAST(sum(days) AS BIGINT) AS days, sum(n) / sum(days) AS rate
FROM d GROUP BY kind, category, ordinal
