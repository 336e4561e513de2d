-- Client records whose email fails the email rule.
SELECT src_ord, AccountNumber, AccountName, ClientName, Facebook, ContactNumber, Email
FROM client
WHERE NOT coalesce(regexp_full_match(Email,
  '[A-Za-z0-9_][A-Za-z0-9._%+-]*@[A-Za-z0-9.-]+\.[A-Za-z|]{1,6}[A-Za-z]'), false)
