SELECT county, period, n, population, vehicles, pop_rate, veh_rate, rank FROM ca_rates
