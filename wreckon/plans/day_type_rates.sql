WITH c AS (SELECT DISTINCT county FROM incidents WHERE year BETWEEN 2016 AND 2019),
e AS (SELECT day_type, count(DISTINCT date) AS days FROM incidents WHERE year BETWEEN 2016 AND 2019 GROUP BY year, day_type),
ed AS (SELECT day_type, CAST(sum(days) AS BIGINT) AS days FROM e GROUP BY day_type),
n AS (SELECT county, day_type, count(*) AS n FROM incidents WHERE year BETWEEN 2016 AND 2019 GROUP BY county, day_type)
SELECT c.county, ed.day_type,
       CAST(list_position(['Weekday','Weekend','Public Holiday'], ed.day_type) AS INTEGER) AS ordinal,
       CAST(coalesce(n.n, 0) AS BIGINT) AS n, ed.days, coalesce(n.n, 0) / ed.days AS rate
FROM c CROSS JOIN ed LEFT JOIN n ON n.county = c.county AND n.day_type = ed.day_type
