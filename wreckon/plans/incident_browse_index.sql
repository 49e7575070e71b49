WITH orders AS (
  SELECT state, id, unnest([
    {'sort_column': 'county', 'value': county}, {'sort_column': 'city', 'value': city},
    {'sort_column': 'street', 'value': street}, {'sort_column': 'severity', 'value': CAST(severity AS VARCHAR)},
    {'sort_column': 'start_ts', 'value': strftime(start_ts, '%Y-%m-%d %H:%M:%S')},
    {'sort_column': 'weather_condition', 'value': weather_condition},
    {'sort_column': 'event_description', 'value': event_description}]) AS o
  FROM incidents_all
)
SELECT state, o.sort_column AS sort_column, id,
       row_number() OVER (PARTITION BY state, o.sort_column ORDER BY o.value ASC NULLS LAST, id) AS position
FROM orders
