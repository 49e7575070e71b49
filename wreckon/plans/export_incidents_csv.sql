SELECT id, state, county, city, street, severity, tmc, event_description, weather_condition, weather_type,
       start_lng, start_lat, start_ts, date, year, month, hour, day, is_weekend, is_holiday, day_type,
       bump, stop, give_way, traffic_signal, traffic_calming
FROM incidents
