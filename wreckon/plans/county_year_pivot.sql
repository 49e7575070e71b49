SELECT county,
       CAST(count(*) FILTER (WHERE year = 2016) AS BIGINT) AS n_2016,
       CAST(count(*) FILTER (WHERE year = 2017) AS BIGINT) AS n_2017,
       CAST(count(*) FILTER (WHERE year = 2018) AS BIGINT) AS n_2018,
       CAST(count(*) FILTER (WHERE year = 2019) AS BIGINT) AS n_2019,
       CAST(count(*) AS BIGINT) AS n_total
FROM incidents WHERE year BETWEEN 2016 AND 2019 GROUP BY county
