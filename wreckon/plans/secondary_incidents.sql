WITH pairs AS (
  SELECT b.state, b.id, b.county, a.id AS first_id, a.state AS first_state, a.start_ts AS first_ts,
         date_diff('second', a.start_ts, b.start_ts) / 60.0 AS minutes,
         2 * 3958.8 * asin(sqrt(
           pow(sin(radians(b.start_lat - a.start_lat) / 2), 2)
           + cos(radians(a.start_lat)) * cos(radians(b.start_lat)) * pow(sin(radians(b.start_lng - a.start_lng) / 2), 2))) AS miles
  FROM incidents_all a JOIN incidents_all b
    ON b.start_ts > a.start_ts AND b.start_ts <= a.start_ts + INTERVAL 120 MINUTE AND a.id <> b.id
)
SELECT state, id, county, count(*) OVER w AS earlier_n, first_id, minutes, miles
FROM pairs WHERE miles <= 2
WINDOW w AS (PARTITION BY state, id)
QUALIFY row_number() OVER (PARTITION BY state, id ORDER BY first_ts, first_id, first_state) = 1
