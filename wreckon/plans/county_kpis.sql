SELECT county,
       format('{:,}', n) AS n_label,
       format('{:,}', CAST(round_even(population, 0) AS BIGINT)) AS population_label,
       format('{:,}', vehicles) AS vehicles_label,
       CAST(CAST(ceil(pop_rate) AS BIGINT) AS VARCHAR) || '/1,000 people' AS pop_rate_label,
       CAST(CAST(ceil(veh_rate) AS BIGINT) AS VARCHAR) || '/1,000 vehicles' AS veh_rate_label,
       CAST(rank AS VARCHAR) || '/' || CAST((SELECT count(DISTINCT county) FROM ca_rates) AS VARCHAR) AS rank_label
FROM ca_rates WHERE period = '2016-2019'
