SELECT county, rank, street, n FROM (
  SELECT county, street, n, CAST(row_number() OVER (PARTITION BY county ORDER BY n DESC, street) AS INTEGER) AS rank
  FROM (
    SELECT county, regexp_replace(street, '^\s+|\s+$', '', 'g') AS street, CAST(count(*) AS BIGINT) AS n
    FROM incidents WHERE year BETWEEN 2016 AND 2019 AND street IS NOT NULL AND regexp_replace(street, '^\s+|\s+$', '', 'g') <> ''
    GROUP BY county, regexp_replace(street, '^\s+|\s+$', '', 'g')
  )
) WHERE rank <= 10
