SELECT state, county, year, CAST(count(*) AS BIGINT) AS n FROM incidents_all GROUP BY state, county, year
