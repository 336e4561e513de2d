-- Integer Tx and Rx when the trimmed text is an optional sign and ASCII digits, else 0.
SELECT src_ord,
       CASE WHEN regexp_full_match(Tx, '\s*[+-]?[0-9]+\s*')
            THEN CAST(regexp_extract(Tx, '([+-]?[0-9]+)', 1) AS BIGINT) ELSE 0 END AS tx,
       CASE WHEN regexp_full_match(Rx, '\s*[+-]?[0-9]+\s*')
            THEN CAST(regexp_extract(Rx, '([+-]?[0-9]+)', 1) AS BIGINT) ELSE 0 END AS rx
FROM net_plan
