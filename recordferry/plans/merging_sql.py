"""Reference SQL of merged accounts and of converted wide subscriptions."""

from recordferry.plans.sql_rules import (
    NORMALIZED_PLANS, WIDE_PLANS, WIDE_SERVERS, email_ok, ilike, normalized_subscriptions, parts, registration_date,
    safe_pattern, storable)
from recordferry.plans.wide_sql import WIDE_UPSERT_SUBSCRIPTIONS_SQL

_NUMBERS = parts("ContactNumber")
# When a record's value counts, by column.
_USABLE = {
    "Status": "Status IN (SELECT status FROM subscription_status)",
    "Profile": f"EXISTS (SELECT 1 FROM ({NORMALIZED_PLANS}) p WHERE {ilike('p.name', safe_pattern('Profile'))})",
    "SubscriptionMode": "SubscriptionMode IN (SELECT name FROM subscription_mode)",
    "DisconnectionMode": "DisconnectionMode IN (SELECT name FROM disconnection_mode)",
    "ConnectionType": "ConnectionType IN (SELECT name FROM connection_type)",
    "DateEntry": f"{registration_date('DateEntry')} IS NOT NULL",
    "Email": email_ok("Email"),
    "ContactNumber": " OR ".join(
        rf"({storable(f'{_NUMBERS}[{i}]')} AND regexp_matches({_NUMBERS}[{i}], '\p{{Nd}}'))" for i in (1, 2)),
    **{c: rf"regexp_matches({c}, '[^ \t\n\r]')" for c in ("ClientName", "Note", "ServerLocation", "Facebook", "Address")},
}
_MERGED = f"""
  SELECT AccountNumber, min(src_ord) AS src_ord,
         {', '.join(f'min_by({c}, src_ord) FILTER (WHERE {ok}) AS {c}' for c, ok in _USABLE.items())}
  FROM client
  WHERE AccountNumber <> '0000000000' AND AccountNumber NOT IN (SELECT id FROM subscription WHERE id IS NOT NULL)
  GROUP BY AccountNumber"""

MIGRATE_MERGED_ACCOUNTS_SQL = f"""
WITH m AS MATERIALIZED ({_MERGED}), d AS (SELECT *, {_NUMBERS} AS p FROM m)
SELECT s.* EXCLUDE (src_ord), CASE WHEN {email_ok('d.Email')} THEN d.Email ELSE 'N/A' END AS email,
       CASE WHEN {storable('p[1]')} THEN p[1] END AS mobile,
       CASE WHEN len(p) >= 2 AND {storable('p[2]')} THEN p[2] END AS mobile_alt,
       d.Facebook AS facebook_url, d.Address AS address
FROM ({normalized_subscriptions('SELECT * FROM m')}) s JOIN d ON d.AccountNumber = s.id"""

CONVERT_WIDE_SUBSCRIPTIONS_SQL = f"""
WITH w AS ({WIDE_UPSERT_SUBSCRIPTIONS_SQL}), np AS ({NORMALIZED_PLANS}), wp AS ({WIDE_PLANS}), ws AS ({WIDE_SERVERS}),
r AS (SELECT *, CASE WHEN reg_date <> TIMESTAMP '2023-06-30 00:00:00' THEN reg_date::DATE END AS day FROM w)
SELECT r.id, CASE WHEN r.status_id = 8 THEN 1 ELSE r.status_id END AS status_id,
       coalesce((SELECT min(np.id) FROM np JOIN wp ON np.name = wp.name AND np.speed = wp.speed AND np.unit = wp.unit
                 WHERE wp.id = r.plan_id AND wp.id <> 1), 0) AS plan_id,
       coalesce((SELECT min(t.id) FROM connection_type t WHERE t.name = r.conn_type), 1) AS connection_type_id,
       coalesce((SELECT min(t.id) FROM subscription_mode t WHERE t.name = r.sub_mode), 1) AS subscription_mode_id,
       coalesce((SELECT min(t.id) FROM disconnection_mode t WHERE t.name = r.dc_mode), 1) AS disconnection_mode_id,
       r.name, r.note, (SELECT min(ws.location) FROM ws WHERE ws.id = r.server_id AND ws.id <> 1) AS server_name,
       r.day AS registration_date, r.day AS activation_date
FROM r WHERE r.id NOT IN (SELECT id FROM subscription WHERE id IS NOT NULL)"""
