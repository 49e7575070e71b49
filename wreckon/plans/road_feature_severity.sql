WITH c AS (
  SELECT feature, present, severity, CAST(count(*) AS BIGINT) AS n
  FROM (
    SELECT severity, unnest([{'feature': 'bump', 'present': bump}, {'feature': 'stop', 'present': stop},
                   {'feature': 'give_way', 'present': give_way}, {'feature': 'traffic_signal', 'present': traffic_signal},
                   {'feature': 'traffic_calming', 'present': traffic_calming}], recursive := true)
    FROM incidents WHERE year BETWEEN 2016 AND 2019
  ) GROUP BY feature, present, severity
)
SELECT feature, present, severity, n, n / sum(n) OVER (PARTITION BY feature, present) AS share FROM c
