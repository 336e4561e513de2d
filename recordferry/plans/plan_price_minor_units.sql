-- Price in hundredths when the trimmed text is integer, else rejected.
SELECT src_ord, Price,
       CASE WHEN regexp_full_match(Price, '\s*[+-]?[0-9]+\s*')
            THEN CAST(regexp_extract(Price, '([+-]?[0-9]+)', 1) AS BIGINT) * 100 END AS price_minor,
       NOT coalesce(regexp_full_match(Price, '\s*[+-]?[0-9]+\s*'), false) AS rejected
FROM net_plan
