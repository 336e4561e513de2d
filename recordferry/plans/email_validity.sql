-- Email validity under the whole-string email rule.
SELECT src_ord, Email,
       coalesce(regexp_full_match(Email,
         '[A-Za-z0-9_][A-Za-z0-9._%+-]*@[A-Za-z0-9.-]+\.[A-Za-z|]{1,6}[A-Za-z]'), false) AS is_valid
FROM client
