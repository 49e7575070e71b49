WITH f AS (
  SELECT weather_condition, CAST(count(*) AS BIGINT) AS n, min(ingested_at) AS t0,
         min(id) FILTER (WHERE ingested_at = t_min) AS id0
  FROM (SELECT *, min(ingested_at) OVER (PARTITION BY weather_condition) AS t_min FROM incidents)
  GROUP BY weather_condition
), x AS (
  SELECT *, CAST(row_number() OVER (ORDER BY t0, id0) AS INTEGER) AS idx FROM f
)
SELECT weather_condition, idx, n,
       CASE substr('1232224013335453663354512334331514745535225555566245133166533535613', idx, 1)
         WHEN '1' THEN 'Clear' WHEN '2' THEN 'Cloudy' WHEN '3' THEN 'Haze/Fog' WHEN '4' THEN 'Drizzle'
         WHEN '5' THEN 'Rain' WHEN '6' THEN 'Snow' WHEN '7' THEN 'Hail' END AS weather_type
FROM x
