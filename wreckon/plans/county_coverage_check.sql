WITH names AS (
  SELECT * FROM (VALUES ('CA', 'california'), ('TX', 'texas'), ('FL', 'florida'), ('NY', 'new york'),
    ('PA', 'pennsylvania'), ('OR', 'oregon'), ('AZ', 'arizona'), ('NC', 'north carolina'),
    ('MN', 'minnesota'), ('WA', 'washington')) t(code, full_name)
),
c AS (SELECT state, county, CAST(count(*) AS BIGINT) AS n FROM incidents_all GROUP BY state, county),
o AS (SELECT DISTINCT split_part(id, ',', 1) AS sn, lower(regexp_extract(id, '[^,]*$')) AS lc FROM county_outlines)
SELECT c.state, c.county, c.n,
       EXISTS (SELECT 1 FROM county_population p WHERE p.state = c.state AND p.ctyname = c.county) AS has_population,
       EXISTS (SELECT 1 FROM vehicles_clean v WHERE v.state = c.state AND v.county = c.county) AS has_vehicles,
       EXISTS (SELECT 1 FROM o WHERE o.sn = nm.full_name AND o.lc = lower(c.county)) AS has_outline,
       EXISTS (SELECT 1 FROM place_points pp WHERE pp.county = c.county AND lower(pp.state) = nm.full_name
               AND pp.state = array_to_string(list_transform(string_split(nm.full_name, ' '), lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ')) AS has_point
FROM c LEFT JOIN names nm ON nm.code = c.state
