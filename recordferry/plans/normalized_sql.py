"""Reference SQL of the normalized migration's queries (DuckDB dialect)."""

from recordferry.plans.sql_rules import (
    NORMALIZED_PLANS, PLAN_CANDIDATES, WIDE_PLANS, email_ok, first_records, ilike, safe_pattern,
    normalized_subscriptions, parts, registration_date, storable)

ALLOWED = "('NORTH HILLCREST', 'SOUTH HILLCREST')"

STATUS_LOOKUP_SQL = """
SELECT c.src_ord,
       coalesce((SELECT min(s.id) FROM subscription_status s WHERE s.status = c.Status), 1) AS status_id_normalized,
       coalesce((SELECT min(s.id) FROM subscription_status s WHERE s.status = c.Status), 8) AS status_id_wide
FROM client c"""

MODE_LOOKUPS_SQL = """
SELECT c.src_ord,
       coalesce((SELECT min(t.id) FROM subscription_mode t WHERE t.name = c.SubscriptionMode), 1) AS subscription_mode_id,
       coalesce((SELECT min(t.id) FROM disconnection_mode t WHERE t.name = c.DisconnectionMode), 1) AS disconnection_mode_id,
       coalesce((SELECT min(t.id) FROM connection_type t WHERE t.name = c.ConnectionType), 1) AS connection_type_id
FROM client c"""

FIRST_RECORD_PER_ACCOUNT_SQL = """
SELECT AccountNumber, min(src_ord) AS src_ord, count(*) AS records
FROM client WHERE AccountNumber IS NOT NULL GROUP BY AccountNumber"""

ALLOW_LIST_FILTER_SQL = f"""
SELECT src_ord, AccountNumber, ServerLocation FROM client WHERE ServerLocation IN {ALLOWED}"""

PROCESSED_COUNT_SQL = f"""
SELECT count(*) AS processed,
       count(*) FILTER (WHERE ServerLocation IN {ALLOWED}) AS allowed_processed
FROM client"""

NORMALIZED_LOAD_SERVERS_SQL = """
SELECT src_ord, Location AS name, Location AS location, Address AS host, Port AS port,
       "User" AS username, Password AS password
FROM (SELECT *, CASE WHEN Location IS NULL THEN 1
                     ELSE row_number() OVER (PARTITION BY Location ORDER BY src_ord) END AS k
      FROM servers)
WHERE k = 1"""

NORMALIZED_LOAD_PLANS_SQL = NORMALIZED_PLANS

NORMALIZED_PLAN_REJECTS_SQL = f"""
SELECT src_ord, rank AS id, Name, Price,
       CASE WHEN Name IS NULL THEN 'name' ELSE 'price' END AS reason
FROM ({PLAN_CANDIDATES})
WHERE Name IS NULL OR price_minor IS NULL"""

NORMALIZED_LOAD_GROUPINGS_SQL = """
SELECT src_ord, Name AS name
FROM (SELECT *, CASE WHEN Name IS NULL THEN 1
                     ELSE row_number() OVER (PARTITION BY Name ORDER BY src_ord) END AS k
      FROM group_manager)
WHERE k = 1"""

NORMALIZED_SUBSCRIPTIONS_SQL = normalized_subscriptions(first_records())

NORMALIZED_SUBSCRIPTIONS_ALLOWED_SERVERS_SQL = normalized_subscriptions(
    first_records(f"ServerLocation IN {ALLOWED}"))

NORMALIZED_FIRST_LOAD_SUBSCRIPTIONS_SQL = normalized_subscriptions(first_records(existing=None))

_NEW = first_records()

NORMALIZED_SUBSCRIBER_DETAILS_SQL = f"""
WITH r AS ({_NEW}), s AS (SELECT *, {parts('ContactNumber')} AS p FROM r)
SELECT AccountNumber AS id, CASE WHEN {email_ok('Email')} THEN Email ELSE 'N/A' END AS email,
       CASE WHEN {storable('p[1]')} THEN p[1] END AS mobile,
       CASE WHEN len(p) >= 2 AND {storable('p[2]')} THEN p[2] END AS mobile_alt,
       Facebook AS facebook_url, Address AS address
FROM s"""

NORMALIZED_SUBSCRIPTION_PROFILES_SQL = f"""
SELECT AccountNumber AS id, AuthenticationMode AS mode, AccountName AS username, Password AS password
FROM ({_NEW})"""

NORMALIZED_SUBSCRIPTION_INSTALLATIONS_SQL = f"""
SELECT AccountNumber AS id, {registration_date('DateEntry')} AS date, Address AS address
FROM ({_NEW})"""

NORMALIZED_IMPORT_LOG_SQL = f"""
WITH s AS (SELECT *, {parts('ContactNumber')} AS p FROM client)
SELECT src_ord, AccountNumber, AccountName, ClientName,
       coalesce(contains(ClientName, chr(241)), false) AS with_enye,
       {storable('p[1]')} AS mobile_ok,
       coalesce(len(p) >= 2, false) AND {storable('p[2]')} AS mobile_alt_ok,
       {email_ok('Email')} AS email_ok,
       CASE WHEN NOT {storable('p[1]')} THEN p[1] END AS mobile_rejected,
       CASE WHEN len(p) >= 2 AND NOT {storable('p[2]')} THEN p[2] END AS mobile_alt_rejected,
       CASE WHEN NOT {email_ok('Email')} THEN Email END AS email_rejected,
       CASE WHEN {registration_date('DateEntry')} IS NULL THEN DateEntry END AS date_rejected
FROM s"""

NORMALIZED_CLIENT_REJECTS_SQL = """
SELECT src_ord, AccountName, ClientName, 'account_number' AS reason
FROM client WHERE AccountNumber IS NULL"""



PLAN_PATTERN_LOOKUP_SQL = f"""
WITH np AS ({NORMALIZED_PLANS}), wp AS ({WIDE_PLANS}),
c AS (SELECT src_ord, {safe_pattern('Profile')} AS pat FROM client)
SELECT c.src_ord,
       coalesce((SELECT min(p.id) FROM np p WHERE {ilike('p.name', 'c.pat')}), 0) AS plan_id,
       coalesce((SELECT min(p.id) FROM wp p WHERE {ilike('p.name', 'c.pat')}), 1) AS plan_id_wide
FROM c"""

PROFILE_MATCH_COUNTS_SQL = f"""
WITH np AS ({NORMALIZED_PLANS}),
pr AS (SELECT Profile, count(*) AS records FROM client WHERE Profile IS NOT NULL GROUP BY Profile)
SELECT pr.Profile, pr.records,
       (SELECT count(*) FROM np p WHERE {ilike('p.name', safe_pattern('pr.Profile'))}) AS matches,
       (SELECT min(p.id) FROM np p WHERE {ilike('p.name', safe_pattern('pr.Profile'))}) AS plan_id
FROM pr"""

UNMATCHED_PROFILES_SQL = f"""
WITH np AS ({NORMALIZED_PLANS}),
pr AS (SELECT Profile, count(*) AS records FROM client GROUP BY Profile)
SELECT pr.Profile, pr.records FROM pr
WHERE NOT EXISTS (SELECT 1 FROM np p WHERE {ilike('p.name', safe_pattern('pr.Profile'))})"""

CLIENT_SEQUENCE_NUMBERS_SQL = """
SELECT src_ord, row_number() OVER (ORDER BY src_ord) AS seq FROM client"""

LAND_CLIENT_EXPORT_SQL = "SELECT * FROM client"

NORMALIZED_FINAL_STATE_AFTER_RESTART_SQL = f"""
SELECT id, status_id, plan_id, connection_type_id, subscription_mode_id, disconnection_mode_id,
       name, note, server_name, registration_date, activation_date FROM subscription
UNION ALL
SELECT id, status_id, plan_id, connection_type_id, subscription_mode_id, disconnection_mode_id,
       name, note, server_name, registration_date, activation_date
FROM ({normalized_subscriptions(first_records())})"""

STREAM_IMPORT_LOG_SQL = NORMALIZED_IMPORT_LOG_SQL
STREAM_NORMALIZED_SUBSCRIPTIONS_SQL = NORMALIZED_SUBSCRIPTIONS_SQL
