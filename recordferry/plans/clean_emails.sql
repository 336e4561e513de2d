-- Stored email: the valid address, else 'N/A' with the original kept as rejected.
WITH c AS (
  SELECT src_ord, Email,
         coalesce(regexp_full_match(Email,
           '[A-Za-z0-9_][A-Za-z0-9._%+-]*@[A-Za-z0-9.-]+\.[A-Za-z|]{1,6}[A-Za-z]'), false) AS ok
  FROM client)
SELECT src_ord, CASE WHEN ok THEN Email ELSE 'N/A' END AS email,
       CASE WHEN NOT ok THEN Email END AS email_rejected
FROM c
