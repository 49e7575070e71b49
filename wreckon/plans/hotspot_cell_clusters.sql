WITH RECURSIVE c AS (
  SELECT county,
         CAST(floor(6378137 * radians(start_lng) / 200) AS BIGINT) AS cell_x,
         CAST(floor(6378137 * ln(tan(pi() / 4 + radians(start_lat) / 2)) / 200) AS BIGINT) AS cell_y,
         CAST(count(*) AS BIGINT) AS n
  FROM incidents WHERE year BETWEEN 2016 AND 2019 GROUP BY ALL HAVING count(*) >= 5
),
e AS (
  SELECT a.county, a.cell_x AS ax, a.cell_y AS ay, b.cell_x AS qx, b.cell_y AS qy
  FROM c a JOIN c b ON a.county = b.county AND abs(a.cell_x - b.cell_x) <= 1 AND abs(a.cell_y - b.cell_y) <= 1
),
reach(county, ax, ay, qx, qy) AS (
  SELECT county, ax, ay, qx, qy FROM e
  UNION
  SELECT r.county, r.ax, r.ay, e.qx, e.qy FROM reach r JOIN e ON e.county = r.county AND e.ax = r.qx AND e.ay = r.qy
),
lab AS (
  SELECT county, ax AS cell_x, ay AS cell_y, min({'x': qx, 'y': qy}) AS s FROM reach GROUP BY county, ax, ay
),
m AS (SELECT c.county, c.cell_x, c.cell_y, c.n, l.s.x AS spot_x, l.s.y AS spot_y FROM c JOIN lab l USING (county, cell_x, cell_y))
SELECT county, cell_x, cell_y, n, spot_x, spot_y,
       CAST(sum(n) OVER (PARTITION BY county, spot_x, spot_y) AS BIGINT) AS spot_n,
       CAST(count(*) OVER (PARTITION BY county, spot_x, spot_y) AS BIGINT) AS spot_cells
FROM m
