SELECT state, ctyname AS county, sum(tot_pop) / 2.0 AS pop_half_sum,
       max(CASE WHEN agegrp = 0 THEN tot_pop END) AS pop_total
FROM county_population GROUP BY state, ctyname
