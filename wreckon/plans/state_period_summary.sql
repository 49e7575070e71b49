WITH st AS (SELECT DISTINCT state FROM accidents_raw),
agg AS (
  SELECT st.state, p.period, CAST(count(i.id) AS BIGINT) AS n, CAST(count(DISTINCT i.county) AS BIGINT) AS counties
  FROM st CROSS JOIN periods p
  LEFT JOIN incidents_all i ON i.state = st.state AND i.year BETWEEN p.y0 AND p.y1
  GROUP BY st.state, p.period
),
pop AS (SELECT state, CAST(sum(tot_pop) AS BIGINT) AS population FROM county_population WHERE agegrp = 0 GROUP BY state),
veh AS (SELECT state, CAST(sum(total) AS BIGINT) AS vehicles FROM vehicles_clean GROUP BY state)
SELECT a.state, a.period, a.n, a.counties, pop.population, veh.vehicles,
       CASE WHEN pop.population <> 0 THEN a.n * 1e3 / pop.population END AS pop_rate,
       CASE WHEN veh.vehicles <> 0 THEN a.n * 1e3 / veh.vehicles END AS veh_rate
FROM agg a LEFT JOIN pop ON pop.state = a.state LEFT JOIN veh ON veh.state = a.state
