WITH c AS (SELECT DISTINCT county FROM incidents WHERE year BETWEEN 2016 AND 2019),
ym AS (SELECT y AS year, m AS month FROM range(2016, 2020) t(y) CROSS JOIN range(1, 13) u(m)),
n AS (SELECT county, year, month, count(*) AS n FROM incidents WHERE year BETWEEN 2016 AND 2019 GROUP BY county, year, month),
d AS (
  SELECT c.county, CAST(ym.year AS INTEGER) AS year, CAST(ym.month AS INTEGER) AS month, CAST(coalesce(n.n, 0) AS BIGINT) AS n
  FROM c CROSS JOIN ym LEFT JOIN n ON n.county = c.county AND n.year = ym.year AND n.month = ym.month
)
SELECT county, year, month, n, lag(n) OVER (PARTITION BY county, month ORDER BY year) AS prev_year_n,
       n - lag(n) OVER (PARTITION BY county, month ORDER BY year) AS change
FROM d
