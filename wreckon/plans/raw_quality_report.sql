WITH f AS (
  SELECT r.*, w.weather_condition IS NULL AND r.weather_condition IS NOT NULL AS unmapped_w,
         r.tmc IS NOT NULL AND c.code IS NULL AS unknown_c
  FROM raw_checked r
  LEFT JOIN weather_dim w ON w.weather_condition = r.weather_condition
  LEFT JOIN code_dim c ON c.code = r.tmc
),
ids AS (SELECT state, id, count(*) AS k FROM accidents_raw GROUP BY state, id),
dist AS (SELECT state, count(*) AS d FROM (SELECT DISTINCT * FROM accidents_raw) GROUP BY state)
SELECT f.state, CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM ids WHERE ids.state = f.state) AS BIGINT) AS ids,
       CAST((SELECT count(*) FROM ids WHERE ids.state = f.state AND k > 1) AS BIGINT) AS redelivered_ids,
       CAST(count(*) - (SELECT d FROM dist WHERE dist.state = f.state) AS BIGINT) AS exact_repeats,
       CAST(count(*) FILTER (WHERE start_ts IS NULL) AS BIGINT) AS bad_start_time,
       CAST(count(*) FILTER (WHERE severity IS NULL OR severity NOT BETWEEN 1 AND 4) AS BIGINT) AS bad_severity,
       CAST(count(*) FILTER (WHERE county IS NULL) AS BIGINT) AS no_county,
       CAST(count(*) FILTER (WHERE unmapped_w) AS BIGINT) AS unmapped_weather,
       CAST(count(*) FILTER (WHERE unknown_c) AS BIGINT) AS unknown_tmc
FROM f GROUP BY f.state
