SELECT year, day_type,
       CAST(list_position(['Weekday','Weekend','Public Holiday'], day_type) AS INTEGER) AS ordinal,
       CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT date) AS BIGINT) AS days,
       count(*) / count(DISTINCT date) AS rate
FROM incidents WHERE year BETWEEN 2016 AND 2019 GROUP BY year, day_type
