WITH ends AS (
  SELECT l.state, l.id, l.start_ts,
         CASE WHEN regexp_full_match(substr(l.end_time, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   AND CAST(substr(l.end_time, 18, 2) AS INTEGER) < 60
              THEN try_strptime(substr(l.end_time, 1, 19), '%Y-%m-%d %H:%M:%S') END AS end_ts
  FROM latest l
),
timed AS (
  SELECT i.county, i.severity, CASE WHEN e.end_ts >= e.start_ts THEN date_diff('second', e.start_ts, e.end_ts) / 60.0 END AS minutes
  FROM incidents i JOIN ends e ON e.state = i.state AND e.id = i.id
  WHERE i.year BETWEEN 2016 AND 2019
)
SELECT county, severity, CAST(count(*) AS BIGINT) AS n, CAST(count(minutes) AS BIGINT) AS timed_n,
       avg(minutes) AS mean_minutes, min(minutes) AS min_minutes,
       quantile_disc(minutes, 0.25) AS p25, quantile_disc(minutes, 0.5) AS p50,
       quantile_disc(minutes, 0.75) AS p75, quantile_disc(minutes, 0.9) AS p90, max(minutes) AS max_minutes
FROM timed GROUP BY county, severity
