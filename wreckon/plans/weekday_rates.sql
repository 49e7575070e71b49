WITH c AS (SELECT DISTINCT county FROM incidents WHERE year BETWEEN 2016 AND 2019),
e AS (SELECT day, count(DISTINCT date) AS days FROM incidents WHERE year BETWEEN 2016 AND 2019 GROUP BY year, day),
ed AS (SELECT day, CAST(sum(days) AS BIGINT) AS days FROM e GROUP BY day),
n AS (SELECT county, day, count(*) AS n FROM incidents WHERE year BETWEEN 2016 AND 2019 GROUP BY county, day)
SELECT c.county, ed.day,
       CAST(list_position(['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'], ed.day) AS INTEGER) AS ordinal,
       CAST(coalesce(n.n, 0) AS BIGINT) AS n, ed.days, coalesce(n.n, 0) / ed.days AS rate
FROM c CROSS JOIN ed LEFT JOIN n ON n.county = c.county AND n.day = ed.day
