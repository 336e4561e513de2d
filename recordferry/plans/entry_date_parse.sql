-- Month/day/year entry dates (same separator twice), else the fallback time.
WITH parts AS (
  SELECT src_ord, DateEntry,
         CASE WHEN regexp_full_match(DateEntry, '([0-9]{1,2})/([0-9]{1,2}| [1-9])/([0-9]{4}|[0-9]{2})')
                OR regexp_full_match(DateEntry, '([0-9]{1,2})-([0-9]{1,2}| [1-9])-([0-9]{4}|[0-9]{2})')
              THEN regexp_extract(DateEntry, '^([0-9]{1,2})[/-]([0-9]{1,2}| [1-9])[/-]([0-9]{4}|[0-9]{2})$',
                                  ['m', 'd', 'y']) END AS p
  FROM client
), ymd AS (
  SELECT src_ord, DateEntry,
         CAST(p.m AS INTEGER) AS m, CAST(trim(p.d) AS INTEGER) AS d,
         CASE WHEN length(p.y) = 2 THEN
                CASE WHEN CAST(p.y AS INTEGER) >= 69 THEN 1900 ELSE 2000 END + CAST(p.y AS INTEGER)
              ELSE CAST(p.y AS INTEGER) END AS y
  FROM parts
), dated AS (
  SELECT src_ord, DateEntry,
         CASE WHEN y >= 1 AND m BETWEEN 1 AND 12 AND d BETWEEN 1 AND 31
                   AND d <= day(last_day(make_date(y, m, 1)))
              THEN make_timestamp(y, m, d, 0, 0, 0) END AS ts
  FROM ymd
)
SELECT src_ord, DateEntry,
       coalesce(ts, TIMESTAMP '2023-06-30 00:00:00') AS entry_ts,
       ts IS NOT NULL AS parsed
FROM dated
