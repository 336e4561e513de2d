-- First ASCII digit run of Speed and the text after it up to the next digit.
SELECT src_ord, Speed AS speed_text,
       CASE WHEN regexp_matches(coalesce(Speed, ''), '[0-9]')
            THEN CAST(regexp_extract(Speed, '([0-9]+)([^0-9]*)', 1) AS INTEGER) ELSE 0 END AS speed,
       CASE WHEN regexp_matches(coalesce(Speed, ''), '[0-9]')
            THEN regexp_extract(Speed, '([0-9]+)([^0-9]*)', 2) ELSE '' END AS unit
FROM net_plan
