-- First two contact parts, each kept when 6 to 15 characters long.
WITH s AS (SELECT src_ord, regexp_split_to_array(ContactNumber, '; |, |/') AS parts FROM client)
SELECT src_ord,
       CASE WHEN length(parts[1]) BETWEEN 6 AND 15 THEN parts[1] END AS mobile,
       CASE WHEN len(parts) >= 2 AND length(parts[2]) BETWEEN 6 AND 15 THEN parts[2] END AS mobile_alt
FROM s
