SELECT id, county, severity,
       CASE severity WHEN 1 THEN 'green' WHEN 2 THEN 'yellow' WHEN 3 THEN 'orange' WHEN 4 THEN 'red' END AS color,
       start_lng AS lng, start_lat AS lat, street
FROM incidents WHERE year BETWEEN 2016 AND 2019
