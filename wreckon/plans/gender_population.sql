SELECT county, gender, population FROM (
  SELECT ctyname AS county, 'Male' AS gender, CAST(max(tot_male) AS BIGINT) AS population
  FROM county_population WHERE state = 'CA' AND agegrp = 0 GROUP BY ctyname
  UNION ALL
  SELECT ctyname, 'Female', CAST(max(tot_female) AS BIGINT)
  FROM county_population WHERE state = 'CA' AND agegrp = 0 GROUP BY ctyname
)
