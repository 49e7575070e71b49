SELECT ctyname AS county,
       CASE WHEN agegrp BETWEEN 1 AND 4 THEN 'Children' WHEN agegrp BETWEEN 5 AND 9 THEN 'Young Adults'
            WHEN agegrp BETWEEN 10 AND 13 THEN 'Middle Age' WHEN agegrp BETWEEN 14 AND 18 THEN 'Elderly' END AS age_band,
       CAST(CASE WHEN agegrp BETWEEN 1 AND 4 THEN 1 WHEN agegrp BETWEEN 5 AND 9 THEN 2
            WHEN agegrp BETWEEN 10 AND 13 THEN 3 WHEN agegrp BETWEEN 14 AND 18 THEN 4 END AS INTEGER) AS ordinal,
       CAST(sum(tot_pop) AS BIGINT) AS population
FROM county_population WHERE state = 'CA' AND agegrp BETWEEN 1 AND 18
GROUP BY ALL
