SELECT county, rank FROM ca_rates WHERE period = '2016-2019'
