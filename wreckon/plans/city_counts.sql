SELECT county, city, CAST(count(*) AS BIGINT) AS n
FROM incidents WHERE year BETWEEN 2016 AND 2019
GROUP BY county, city
