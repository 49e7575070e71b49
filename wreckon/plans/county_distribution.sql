SELECT CAST(row_number() OVER (ORDER BY pop_rate DESC NULLS LAST, county) AS INTEGER) AS position,
       county, n, CASE WHEN n > 0 THEN log10(n) END AS log10_n, pop_rate, veh_rate,
       pop_rate * 5000 AS pop_rate_x5000, veh_rate * 5000 AS veh_rate_x5000
FROM ca_rates WHERE period = '2016-2019'
