WITH p AS (
  SELECT ctyname AS county,
         max(CASE WHEN agegrp = 0 THEN tot_pop END) AS population,
         CAST(sum(CASE WHEN agegrp BETWEEN 14 AND 18 THEN tot_pop END) AS BIGINT) AS elderly,
         CAST(sum(CASE WHEN agegrp BETWEEN 1 AND 3 THEN tot_pop END) AS BIGINT) AS children,
         bool_or(agegrp = 0) AS has_total
  FROM county_population WHERE state = 'CA' GROUP BY ctyname
), j AS (
  SELECT p.county, p.population, p.elderly, p.children, v.total AS vehicles,
         p.elderly / p.population AS fe, p.children / p.population AS fc, v.total / p.population AS fv
  FROM p LEFT JOIN vehicles_clean v ON v.state = 'CA' AND v.county = p.county
  WHERE p.has_total
)
SELECT county, population, elderly, children, vehicles,
       CASE WHEN fe = 0 THEN 0.0 ELSE round_even(fe, CAST(1 - floor(log10(abs(fe))) AS INTEGER)) END AS pct_elderly,
       CASE WHEN fc = 0 THEN 0.0 ELSE round_even(fc, CAST(1 - floor(log10(abs(fc))) AS INTEGER)) END AS pct_children,
       CASE WHEN fv = 0 THEN 0.0 ELSE round_even(fv, CAST(1 - floor(log10(abs(fv))) AS INTEGER)) END AS pct_vehicles
FROM j
