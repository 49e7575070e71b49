WITH px AS (
  SELECT county, severity, start_lng, start_lat,
         CAST(floor((start_lng + 180) / 360 * 256 * pow(2, 10) / 80) AS BIGINT) AS cell_x,
         CAST(floor((1 - ln(tan(radians(start_lat)) + 1 / cos(radians(start_lat))) / pi()) / 2 * 256 * pow(2, 10) / 80) AS BIGINT) AS cell_y
  FROM incidents WHERE year BETWEEN 2016 AND 2019
)
SELECT county, severity, cell_x, cell_y, CAST(count(*) AS BIGINT) AS n, avg(start_lng) AS lng, avg(start_lat) AS lat
FROM px GROUP BY county, severity, cell_x, cell_y
