-- Shared views for the reference SQL of the reports (DuckDB dialect), written
-- independently of the Spark plans. Base tables are registered under their own names.
event_code_rows AS (
  SELECT r.row_html, r.pos
  FROM (
    SELECT unnest(rws) AS row_html, generate_subscripts(rws, 1) AS pos
    FROM (
      SELECT regexp_extract_all(
               regexp_extract(html, '(?is)<table(?:\s[^>]*)?>(.*?)</table>', 1),
               '(?is)<tr(?:\s[^>]*)?>(.*?)</tr>', 1) AS rws
      FROM (SELECT arg_max(html, {'f': fetched_at, 'p': page_id}) AS html FROM code_pages WHERE contains(html, '<table'))
      WHERE html IS NOT NULL
    )
  ) r
  WHERE r.pos > 1
),
event_code_cells AS (
  SELECT pos - 1 AS row_pos,
         regexp_extract_all(row_html, '(?is)<t[dh](?:\s[^>]*)?>(.*?)</t[dh]>', 1) AS cells
  FROM event_code_rows
),
event_code_text AS (
  SELECT row_pos,
         trim(regexp_replace(
           replace(replace(replace(replace(replace(
             regexp_replace(cells[1], '<[^>]*>', '', 'g'),
             '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&nbsp;', ' '), '&amp;', '&'),
           '\s+', ' ', 'g')) AS c1,
         trim(regexp_replace(
           replace(replace(replace(replace(replace(
             regexp_replace(cells[2], '<[^>]*>', '', 'g'),
             '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&nbsp;', ' '), '&amp;', '&'),
           '\s+', ' ', 'g')) AS c2
  FROM event_code_cells
),
event_codes AS (
  SELECT TRY_CAST(c1 AS INTEGER) AS tmc, c2 AS event_description, row_pos FROM event_code_text
),
code_dim AS (
  SELECT CAST(tmc AS DOUBLE) AS code, arg_min(event_description, row_pos) AS event_description
  FROM event_codes WHERE tmc IS NOT NULL GROUP BY tmc
),
holiday_dim AS (
  SELECT DISTINCT state, CAST(holiday_date AS DATE) AS holiday_date
  FROM holiday_dates WHERE state IS NOT NULL AND holiday_date IS NOT NULL
),
weather_dim AS (
  SELECT weather_condition, min(weather_type) AS weather_type FROM weather_classes GROUP BY weather_condition
),
raw_checked AS (
  SELECT *,
         CASE WHEN regexp_full_match(substr(start_time, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   AND CAST(substr(start_time, 18, 2) AS INTEGER) < 60
              THEN try_strptime(substr(start_time, 1, 19), '%Y-%m-%d %H:%M:%S') END AS start_ts
  FROM accidents_raw
),
raw_reasons AS (
  SELECT *,
         CASE WHEN start_ts IS NULL THEN 'bad_start_time'
              WHEN severity IS NULL OR severity NOT BETWEEN 1 AND 4 THEN 'bad_severity'
              WHEN county IS NULL THEN 'no_county' END AS reason
  FROM raw_checked
),
latest AS (
  SELECT * FROM raw_reasons
  QUALIFY row_number() OVER (
    PARTITION BY state, id
    ORDER BY ingested_at DESC NULLS LAST, source_file DESC NULLS LAST, start_time ASC NULLS FIRST,
             severity ASC NULLS FIRST, county ASC NULLS FIRST, city ASC NULLS FIRST, street ASC NULLS FIRST,
             tmc ASC NULLS FIRST, weather_condition ASC NULLS FIRST, start_lng ASC NULLS FIRST,
             start_lat ASC NULLS FIRST, end_time ASC NULLS FIRST) = 1
),
incidents_all AS (
  SELECT l.id, l.state, l.county, l.city, l.street, l.severity, l.tmc, c.event_description,
         l.weather_condition, w.weather_type, l.start_lng, l.start_lat,
         CAST(l.start_ts AS TIMESTAMP) AS start_ts, CAST(l.start_ts AS DATE) AS date,
         CAST(year(l.start_ts) AS INTEGER) AS year, CAST(month(l.start_ts) AS INTEGER) AS month,
         CAST(hour(l.start_ts) AS INTEGER) AS hour, dayname(l.start_ts) AS day,
         isodow(l.start_ts) IN (6, 7) AS is_weekend, h.holiday_date IS NOT NULL AS is_holiday,
         CASE WHEN h.holiday_date IS NOT NULL THEN 'Public Holiday'
              WHEN isodow(l.start_ts) IN (6, 7) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
         l.bump, l.stop, l.give_way, l.traffic_signal, l.traffic_calming,
         l.ingested_at, l.source_file
  FROM latest l
  LEFT JOIN code_dim c ON l.tmc = c.code
  LEFT JOIN holiday_dim h ON h.state = l.state AND h.holiday_date = CAST(l.start_ts AS DATE)
  LEFT JOIN weather_dim w ON w.weather_condition = l.weather_condition
  WHERE l.reason IS NULL
),
incidents AS (
  SELECT * FROM incidents_all WHERE state = 'CA'
),
vehicle_sheet AS (
  SELECT DISTINCT ON (state, row_no) * FROM vehicle_counts WHERE counties <> 'OUT OF STATE'
),
vehicle_pairs AS (
  SELECT coalesce(s.state, p.state) AS state, s.counties, p.county, s.autos, s.trucks, s.trlrs, s.misc, s.total
  FROM (SELECT *, row_number() OVER (PARTITION BY state ORDER BY row_no) AS pos FROM vehicle_sheet) s
  FULL JOIN (SELECT state, county, row_number() OVER (PARTITION BY state ORDER BY county) AS pos
             FROM (SELECT DISTINCT state, ctyname AS county FROM county_population WHERE ctyname IS NOT NULL)) p
    ON s.state = p.state AND s.pos = p.pos
),
vehicles_clean AS (
  SELECT state, county,
         TRY_CAST(replace(autos, ',', '') AS BIGINT) AS autos,
         TRY_CAST(replace(trucks, ',', '') AS BIGINT) AS trucks,
         TRY_CAST(replace(trlrs, ',', '') AS BIGINT) AS trlrs,
         TRY_CAST(replace(misc, ',', '') AS BIGINT) AS misc,
         TRY_CAST(replace(total, ',', '') AS BIGINT) AS total
  FROM vehicle_pairs
  WHERE state NOT IN (
    SELECT state FROM vehicle_pairs
    WHERE counties IS NULL OR county IS NULL OR levenshtein(upper(counties), upper(county)) > 1)
),
pop_half AS (
  SELECT state, ctyname AS county, sum(tot_pop) / 2.0 AS population FROM county_population GROUP BY state, ctyname
),
periods AS (
  SELECT * FROM (VALUES ('2016', 2016, 2016, 1), ('2017', 2017, 2017, 2), ('2018', 2018, 2018, 3),
                        ('2019', 2019, 2019, 4), ('2016-2019', 2016, 2019, 5)) p(period, y0, y1, period_pos)
),
county_rates_all AS (
  SELECT c.state, c.county, p.period,
         CAST(count(i.id) AS BIGINT) AS n
  FROM (SELECT DISTINCT state, county FROM incidents_all WHERE year BETWEEN 2016 AND 2019) c
  CROSS JOIN periods p
  LEFT JOIN incidents_all i ON i.state = c.state AND i.county = c.county AND i.year BETWEEN p.y0 AND p.y1
  GROUP BY c.state, c.county, p.period
),
county_rates_rated AS (
  SELECT r.state, r.county, r.period, r.n, CAST(ph.population AS DOUBLE) AS population,
         v.total AS vehicles,
         CASE WHEN ph.population <> 0 THEN r.n * 1e3 / ph.population END AS pop_rate,
         CASE WHEN v.total <> 0 THEN r.n * 1e3 / v.total END AS veh_rate
  FROM county_rates_all r
  LEFT JOIN pop_half ph ON ph.state = r.state AND ph.county = r.county
  LEFT JOIN vehicles_clean v ON v.state = r.state AND v.county = r.county
),
county_rates_states AS (
  SELECT *, CASE WHEN pop_rate IS NOT NULL THEN
              CAST(dense_rank() OVER (PARTITION BY state, period ORDER BY pop_rate DESC NULLS LAST) AS INTEGER) END AS rank
  FROM county_rates_rated
),
ca_rates AS (
  SELECT county, period, n, population, vehicles, pop_rate, veh_rate, rank FROM county_rates_states WHERE state = 'CA'
)
