WITH v AS (SELECT DISTINCT ON (id, ring, seq) * FROM county_outlines),
r AS (SELECT id, ring, list({'lng': lng, 'lat': lat} ORDER BY seq) AS pts FROM v GROUP BY id, ring),
p AS (
  SELECT id, split_part(id, ',', 1) AS state_name,
         array_to_string(list_transform(string_split(lower(regexp_extract(id, '[^,]*$')), ' '),
                                        lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ') AS county,
         list(pts ORDER BY ring) AS polygon
  FROM r GROUP BY id
),
c AS (SELECT lower(county) AS k, sum(n) AS n FROM ca_rates WHERE period = '2016-2019' GROUP BY lower(county))
SELECT p.id, p.county, p.polygon, CAST(coalesce(c.n, 0) AS BIGINT) AS n, sqrt(coalesce(c.n, 0)) AS sqrt_n
FROM p LEFT JOIN c ON c.k = lower(p.county)
WHERE p.state_name = 'california'
