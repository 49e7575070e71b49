SELECT 'period' AS kind, period AS value, CAST(period_pos AS INTEGER) AS position FROM periods
UNION ALL
SELECT 'county', county, CAST(row_number() OVER (ORDER BY county) AS INTEGER)
FROM (SELECT DISTINCT county FROM incidents WHERE year BETWEEN 2016 AND 2019)
