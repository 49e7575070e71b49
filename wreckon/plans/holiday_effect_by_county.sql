WITH h AS (SELECT CAST(count(*) AS BIGINT) AS h FROM holiday_dim WHERE state = 'CA' AND year(holiday_date) BETWEEN 2016 AND 2019),
c AS (
  SELECT county, CAST(count(*) FILTER (WHERE is_holiday) AS BIGINT) AS holiday_n,
         CAST(count(*) FILTER (WHERE NOT is_holiday) AS BIGINT) AS other_n
  FROM incidents WHERE year BETWEEN 2016 AND 2019 GROUP BY county
), r AS (
  SELECT c.county, h.h AS holiday_days, c.holiday_n, c.other_n,
         CASE WHEN h.h > 0 THEN c.holiday_n / h.h END AS holiday_rate,
         CASE WHEN 1461 - h.h > 0 THEN c.other_n / (1461 - h.h) END AS other_rate
  FROM c CROSS JOIN h
)
SELECT *, CASE WHEN other_rate <> 0 THEN holiday_rate / other_rate END AS ratio FROM r
