SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY start_ts DESC, id) AS INTEGER) AS position,
         id, county, city, street, severity, start_ts, weather_condition, event_description
  FROM incidents
  WHERE contains(lower(county), 'rain') IS TRUE OR contains(lower(city), 'rain') IS TRUE
     OR contains(lower(street), 'rain') IS TRUE OR contains(lower(weather_condition), 'rain') IS TRUE
     OR contains(lower(event_description), 'rain') IS TRUE
) WHERE position BETWEEN 1 AND 50
