"""Reference SQL of the data-quality reports (DuckDB dialect)."""

from recordferry.plans.sql_rules import email_ok, mobile_ok, parts, registration_date, speed, unit
from recordferry.sources.schemas import CLIENT_COLUMNS

CONTACT_QUALITY_BY_SERVER_SQL = f"""
SELECT ServerLocation, count(*) AS records, count(DISTINCT AccountNumber) AS accounts,
       count(*) FILTER (WHERE NOT {email_ok('Email')}) AS bad_email,
       count(*) FILTER (WHERE NOT {mobile_ok('ContactNumber')}) AS bad_phone,
       count(*) FILTER (WHERE NOT {email_ok('Email')} AND NOT {mobile_ok('ContactNumber')}) AS bad_both
FROM client GROUP BY ServerLocation"""

_ALL = ", ".join(f'"{c}"' for c in CLIENT_COLUMNS)

DUPLICATE_ACCOUNTS_SQL = f"""
WITH v AS (SELECT {_ALL}, count(*) AS n FROM client WHERE AccountNumber IS NOT NULL GROUP BY ALL),
a AS (SELECT AccountNumber, count(*) AS records, min(src_ord) AS first_src_ord,
             max(src_ord) AS last_src_ord,
             count(DISTINCT ClientName) AS names, count(DISTINCT Email) AS emails,
             count(DISTINCT ContactNumber) AS contacts, count(DISTINCT Status) AS statuses,
             count(DISTINCT Profile) AS profiles
      FROM client WHERE AccountNumber IS NOT NULL GROUP BY AccountNumber HAVING count(*) >= 2)
SELECT a.AccountNumber, a.records, a.first_src_ord, a.last_src_ord,
       a.records - (SELECT count(*) FROM v WHERE v.AccountNumber = a.AccountNumber) AS copies,
       a.names, a.emails, a.contacts, a.statuses, a.profiles
FROM a"""

PLACEHOLDER_ACCOUNT_RECORDS_SQL = """
SELECT src_ord, AccountName, ClientName, ServerLocation, DateEntry,
       src_ord = min(src_ord) OVER () AS kept
FROM client WHERE AccountNumber = '0000000000'"""

UNMATCHED_DIMENSION_VALUES_SQL = """
WITH v AS (
  SELECT 'status' AS dimension, Status AS value FROM client
  UNION ALL SELECT 'subscription_mode', SubscriptionMode FROM client
  UNION ALL SELECT 'disconnection_mode', DisconnectionMode FROM client
  UNION ALL SELECT 'connection_type', ConnectionType FROM client),
n AS (
  SELECT 'status' AS dimension, status AS value FROM subscription_status
  UNION ALL SELECT 'subscription_mode', name FROM subscription_mode
  UNION ALL SELECT 'disconnection_mode', name FROM disconnection_mode
  UNION ALL SELECT 'connection_type', name FROM connection_type)
SELECT dimension, value, count(*) AS records FROM v
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.dimension = v.dimension AND n.value = v.value)
GROUP BY dimension, value"""

UNMATCHED_SERVER_LOCATIONS_SQL = """
SELECT ServerLocation, count(*) AS records, count(DISTINCT AccountNumber) AS accounts
FROM client c
WHERE NOT EXISTS (SELECT 1 FROM servers s WHERE s.Location = c.ServerLocation)
GROUP BY ServerLocation"""

UNMATCHED_GROUPINGS_SQL = """
SELECT "Grouping", count(*) AS records FROM client c
WHERE NOT EXISTS (SELECT 1 FROM group_manager g WHERE g.Name = c."Grouping")
GROUP BY "Grouping" """

PLAN_CATALOG_DUPLICATES_SQL = f"""
SELECT Name, speed, unit, count(*) AS rows, min(src_ord) AS first_src_ord,
       count(DISTINCT Price) AS prices
FROM (SELECT src_ord, Name, Price, {speed('Speed')} AS speed, {unit('Speed')} AS unit
      FROM net_plan WHERE Name IS NOT NULL)
GROUP BY Name, speed, unit HAVING count(*) >= 2"""

BILLS_WITHOUT_CLIENT_SQL = """
SELECT src_ord, AccountNumber, AccountName, Type, AmountDue AS amount_due FROM bill_print b
WHERE NOT EXISTS (SELECT 1 FROM client c WHERE c.AccountNumber = b.AccountNumber)"""

ENTRY_DATE_REJECTS_SQL = f"""
SELECT src_ord, AccountNumber, DateEntry FROM client WHERE {registration_date('DateEntry')} IS NULL"""

EXISTING_SUBSCRIPTION_DRIFT_SQL = f"""
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY AccountNumber ORDER BY src_ord) AS k
                          FROM client WHERE AccountNumber IS NOT NULL) WHERE k = 1)
SELECT s.id,
       s.status_id IS DISTINCT FROM coalesce((SELECT min(t.id) FROM subscription_status t
                                              WHERE t.status = f.Status), 1) AS status_differs,
       s.name IS DISTINCT FROM f.ClientName AS name_differs,
       s.server_name IS DISTINCT FROM f.ServerLocation AS server_differs,
       s.registration_date IS DISTINCT FROM {registration_date('f.DateEntry')} AS date_differs
FROM subscription s JOIN f ON s.id = f.AccountNumber"""

SUBSCRIPTIONS_WITHOUT_DETAIL_SQL = """
SELECT id, name, registration_date FROM subscription s
WHERE NOT EXISTS (SELECT 1 FROM subscriber_detail d WHERE d.id = s.id)"""

ORPHAN_SUBSCRIBER_DETAILS_SQL = """
SELECT id, email, mobile, EXISTS (SELECT 1 FROM portal_user u WHERE u.username = d.id) AS has_user
FROM subscriber_detail d
WHERE NOT EXISTS (SELECT 1 FROM subscription s WHERE s.id = d.id)"""

DETAIL_CONTACT_RECHECK_SQL = f"""
SELECT id, {email_ok('email')} AS email_valid, {mobile_ok('mobile')} AS mobile_valid,
       {mobile_ok('mobile_alt')} AS mobile_alt_valid
FROM subscriber_detail"""

CLIENT_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE "{c}" IS NULL) AS nulls,
       count(*) FILTER (WHERE "{c}" = '') AS empties,
       count(*) FILTER (WHERE "{c}" <> '' AND regexp_matches("{c}", '^[ \\t\\n\\r]|[ \\t\\n\\r]$')) AS padded,
       count(DISTINCT "{c}") AS distinct_values
FROM client""" for c in CLIENT_COLUMNS)

MIGRATION_RECONCILIATION_SQL = """
WITH k AS (SELECT AccountNumber, count(*) AS n FROM client GROUP BY AccountNumber)
SELECT sum(n)::BIGINT AS source_records,
       coalesce(sum(n) FILTER (WHERE AccountNumber IS NULL), 0)::BIGINT AS null_account,
       count(AccountNumber)::BIGINT AS accounts,
       coalesce(sum(n - 1) FILTER (WHERE AccountNumber IS NOT NULL), 0)::BIGINT AS duplicate_records,
       count(*) FILTER (WHERE AccountNumber IN (SELECT id FROM subscription))::BIGINT AS already_present,
       (count(AccountNumber) - count(*) FILTER (WHERE AccountNumber IN (SELECT id FROM subscription)))::BIGINT AS inserted,
       coalesce(sum(n) FILTER (WHERE AccountNumber = '0000000000'), 0)::BIGINT AS placeholder_records
FROM k"""

# The contacts of every record, as CTEs that end in e(src_ord, a, k).
_CONTACTS = f"""
s AS (
  SELECT src_ord, AccountNumber, Email, {parts('ContactNumber')} AS p FROM client WHERE AccountNumber IS NOT NULL),
m AS (
  SELECT src_ord, AccountNumber, Email,
         CASE WHEN {'coalesce(length(p[1]) BETWEEN 6 AND 15, false)'} THEN p[1] END AS m1,
         CASE WHEN len(p) >= 2 AND coalesce(length(p[2]) BETWEEN 6 AND 15, false) THEN p[2] END AS m2
  FROM s),
e AS (
  SELECT DISTINCT src_ord, AccountNumber AS a, 'e:' || lower(Email) AS k FROM m WHERE {email_ok('Email')}
  UNION SELECT src_ord, AccountNumber, 'm:' || regexp_replace(m1, '\\s', '', 'g') FROM m WHERE {mobile_ok('m1')}
  UNION SELECT src_ord, AccountNumber, 'm:' || regexp_replace(m2, '\\s', '', 'g') FROM m WHERE {mobile_ok('m2')})"""

PLACEHOLDER_ACCOUNT_MATCHES_SQL = f"""
WITH {_CONTACTS},
f AS (
  SELECT x.src_ord, count(DISTINCT y.a) AS n, min(y.a) AS a
  FROM e x JOIN e y ON x.k = y.k WHERE x.a = '0000000000' AND y.a <> '0000000000' GROUP BY x.src_ord)
SELECT c.src_ord, coalesce(f.n, 0) AS candidates, CASE WHEN f.n = 1 THEN f.a END AS matched_account
FROM client c LEFT JOIN f ON c.src_ord = f.src_ord WHERE c.AccountNumber = '0000000000'"""

# Connected components by repeated min-label propagation over shared contact keys.
ACCOUNTS_SHARING_CONTACTS_SQL = f"""
WITH RECURSIVE {_CONTACTS},
pairs AS (SELECT DISTINCT x.a AS a, y.a AS b FROM e x JOIN e y ON x.k = y.k),
reach(a, b) AS (
  SELECT a, b FROM pairs
  UNION
  SELECT r.a, p.b FROM reach r JOIN pairs p ON r.b = p.a),
g AS (SELECT a, min(b) AS group_id FROM reach GROUP BY a)
SELECT a AS AccountNumber, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM g QUALIFY group_size >= 2"""
