WITH c AS (
  SELECT county,
         CAST(floor(6378137 * radians(start_lng) / 200) AS BIGINT) AS cell_x,
         CAST(floor(6378137 * ln(tan(pi() / 4 + radians(start_lat) / 2)) / 200) AS BIGINT) AS cell_y,
         count(*) AS n
  FROM incidents WHERE year BETWEEN 2016 AND 2019 GROUP BY ALL
)
SELECT county, cell_x, cell_y, CAST(n AS BIGINT) AS n, n / max(n) OVER (PARTITION BY county) AS intensity FROM c
