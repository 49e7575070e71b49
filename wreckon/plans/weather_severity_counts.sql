SELECT county, weather_type, severity, CAST(count(*) AS BIGINT) AS n
FROM incidents WHERE year BETWEEN 2016 AND 2019 AND weather_type IS NOT NULL
GROUP BY county, weather_type, severity
