SELECT CAST(ingested_at AS DATE) AS arrival_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(start_ts) AS BIGINT) AS valid_time_rows,
       CAST(count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(start_ts) > 604800000000) AS BIGINT) AS late_rows,
       max(epoch_us(ingested_at) - epoch_us(start_ts)) / 3600000000.0 AS max_lateness_hours
FROM raw_checked GROUP BY CAST(ingested_at AS DATE)
