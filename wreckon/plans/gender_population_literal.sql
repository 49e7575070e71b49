WITH s AS (
  SELECT ctyname AS county, sum(tot_male) AS m, sum(tot_female) AS w
  FROM county_population WHERE state = 'CA' GROUP BY ctyname
), f AS (SELECT county, count(*) AS f FROM ca_rates GROUP BY county)
SELECT s.county, g.gender, CAST(CASE g.gender WHEN 'Male' THEN s.m ELSE s.w END * coalesce(f.f, 1) AS BIGINT) AS population
FROM s CROSS JOIN (VALUES ('Male'), ('Female')) g(gender) LEFT JOIN f ON f.county = s.county
