SELECT id, state, source_file, ingested_at, reason FROM raw_reasons WHERE reason IS NOT NULL
