SELECT tmc, event_description FROM event_codes
