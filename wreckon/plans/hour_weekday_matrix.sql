SELECT county, day,
       CAST(list_position(['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'], day) AS INTEGER) AS ordinal,
       hour, CAST(count(*) AS BIGINT) AS n
FROM incidents WHERE year BETWEEN 2016 AND 2019 GROUP BY county, day, hour
