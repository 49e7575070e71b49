SELECT i.weather_condition, w.weather_type, i.n
FROM (SELECT weather_condition, CAST(count(*) AS BIGINT) AS n FROM incidents GROUP BY weather_condition) i
LEFT JOIN weather_dim w ON w.weather_condition = i.weather_condition
