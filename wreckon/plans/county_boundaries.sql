WITH v AS (SELECT DISTINCT ON (id, ring, seq) * FROM county_outlines),
r AS (
  SELECT id, ring, list({'lng': lng, 'lat': lat} ORDER BY seq) AS pts FROM v GROUP BY id, ring
),
p AS (SELECT id, list(pts ORDER BY ring) AS polygon FROM r GROUP BY id)
SELECT id, split_part(id, ',', 1) AS state_name,
       array_to_string(list_transform(string_split(lower(regexp_extract(id, '[^,]*$')), ' '),
                                      lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ') AS county,
       polygon
FROM p
