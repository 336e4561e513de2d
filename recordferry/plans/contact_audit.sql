-- Records failing the email or mobile rule, one row per failed check.
WITH checked AS (
  SELECT *,
         coalesce(regexp_full_match(Email,
           '[A-Za-z0-9_][A-Za-z0-9._%+-]*@[A-Za-z0-9.-]+\.[A-Za-z|]{1,6}[A-Za-z]'), false) AS email_ok,
         coalesce(regexp_full_match(ContactNumber,
           '(?:\p{Nd}{2}[\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]?\p{Nd}{3}|0\p{Nd}{3})[\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]?\p{Nd}{3}[\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]?\p{Nd}{4}'), false) AS phone_ok
  FROM client
)
SELECT 'No_emails' AS report, src_ord, AccountNumber, AccountName, ClientName, Facebook, ContactNumber, Email
FROM checked WHERE NOT email_ok
UNION ALL
SELECT 'No_phone' AS report, src_ord, AccountNumber, AccountName, ClientName, Facebook, ContactNumber, Email
FROM checked WHERE NOT phone_ok
