-- Client records whose whole contact cell is not one mobile number.
SELECT src_ord, AccountNumber, AccountName, ClientName, Facebook, ContactNumber, Email
FROM client
WHERE NOT coalesce(regexp_full_match(ContactNumber,
  '(?:\p{Nd}{2}[\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]?\p{Nd}{3}|0\p{Nd}{3})[\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]?\p{Nd}{3}[\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]?\p{Nd}{4}'), false)
