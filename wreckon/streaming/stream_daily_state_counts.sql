SELECT state, date, CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE severity IN (3, 4)) AS BIGINT) AS severe
FROM incidents_all GROUP BY state, date
