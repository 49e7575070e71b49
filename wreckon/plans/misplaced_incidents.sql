WITH names AS (
  SELECT * FROM (VALUES ('CA', 'california'), ('TX', 'texas'), ('FL', 'florida'), ('NY', 'new york'),
    ('PA', 'pennsylvania'), ('OR', 'oregon'), ('AZ', 'arizona'), ('NC', 'north carolina'),
    ('MN', 'minnesota'), ('WA', 'washington')) t(code, full_name)
),
vertices AS (SELECT DISTINCT id, ring, seq, lng, lat FROM county_outlines),
edges AS (
  SELECT id, ring, lng AS x1, lat AS y1, lead(lng) OVER w AS x2, lead(lat) OVER w AS y2
  FROM vertices WINDOW w AS (PARTITION BY id, ring ORDER BY seq)
),
points AS (SELECT DISTINCT start_lng AS x, start_lat AS y FROM incidents_all),
inside AS (
  SELECT DISTINCT x, y, id FROM (
    SELECT x, y, id, ring FROM points, edges
    WHERE (y1 > y) <> (y2 > y) AND x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)
    GROUP BY x, y, id, ring HAVING count(*) % 2 = 1)
),
found AS (SELECT x, y, list_sort(list(id)) AS ids FROM inside GROUP BY x, y),
own AS (
  SELECT i.id, i.state, i.county, i.start_lng AS lng, i.start_lat AS lat,
         coalesce(f.ids, []) AS found_in,
         (SELECT list(DISTINCT o.id) FROM county_outlines o
          WHERE split_part(o.id, ',', 1) = n.full_name AND lower(regexp_extract(o.id, '[^,]*$')) = lower(i.county)) AS own_ids
  FROM incidents_all i LEFT JOIN names n ON n.code = i.state
  LEFT JOIN found f ON f.x = i.start_lng AND f.y = i.start_lat
)
SELECT id, state, county, lng, lat, own_ids IS NOT NULL AS has_outline, found_in
FROM own WHERE own_ids IS NULL OR NOT list_has_any(found_in, own_ids)
