-- Name, speed and unit joined by single spaces.
SELECT src_ord,
       Name || ' ' ||
       CAST(CASE WHEN regexp_matches(coalesce(Speed, ''), '[0-9]')
                 THEN CAST(regexp_extract(Speed, '([0-9]+)([^0-9]*)', 1) AS INTEGER) ELSE 0 END AS VARCHAR)
       || ' ' ||
       CASE WHEN regexp_matches(coalesce(Speed, ''), '[0-9]')
            THEN regexp_extract(Speed, '([0-9]+)([^0-9]*)', 2) ELSE '' END AS description
FROM net_plan
