"""Reference SQL of the wide migration's queries (DuckDB dialect)."""

from recordferry.plans.sql_rules import (
    PLAN_CANDIDATES, WIDE_GROUPINGS, WIDE_PLANS, WIDE_SERVERS, ilike, mdy_date, safe_pattern)

WIDE_LOAD_PLANS_SQL = WIDE_PLANS
WIDE_LOAD_GROUPINGS_SQL = WIDE_GROUPINGS
WIDE_LOAD_SERVERS_SQL = WIDE_SERVERS

WIDE_PLAN_REJECTS_SQL = f"""
SELECT src_ord, rank + 1 AS id, Name, Price FROM ({PLAN_CANDIDATES}) WHERE price_minor IS NULL"""

LAST_RECORD_PER_ACCOUNT_SQL = """
SELECT AccountNumber, src_ord, ClientName, Status, DateEntry
FROM (SELECT *, row_number() OVER (PARTITION BY AccountNumber ORDER BY src_ord DESC) AS k
      FROM client WHERE AccountNumber IS NOT NULL)
WHERE k = 1"""

SERVER_LOOKUP_SQL = f"""
WITH s AS ({WIDE_SERVERS})
SELECT c.src_ord, coalesce((SELECT min(s.id) FROM s WHERE s.location = c.ServerLocation), 1) AS server_id
FROM client c"""

GROUPING_LOOKUP_SQL = f"""
WITH g AS ({WIDE_GROUPINGS})
SELECT c.src_ord, coalesce((SELECT min(g.id) FROM g WHERE g.name = c.Grouping), 1) AS grouping_id
FROM client c"""


def wide_rows_sql(records: str) -> str:
    entry = f"coalesce(CAST({mdy_date('r.DateEntry')} AS TIMESTAMP), TIMESTAMP '2023-06-30 00:00:00')"
    return f"""
WITH plans AS ({WIDE_PLANS}), srv AS ({WIDE_SERVERS}), grp AS ({WIDE_GROUPINGS}),
r AS (SELECT *, {safe_pattern('Profile')} AS pat FROM ({records}))
SELECT r.AccountNumber AS id, r.src_ord, r.Email AS email, r.Address AS billing_address,
       r.Facebook AS fb_link, r.ContactNumber AS cpnum_1,
       coalesce((SELECT min(s.id) FROM subscription_status s WHERE s.status = r.Status), 8) AS status_id,
       {entry} AS date_created, {entry} AS date_updated, {entry} AS reg_date,
       r.Address AS installation_address,
       coalesce((SELECT min(p.id) FROM plans p WHERE {ilike('p.name', 'r.pat')}), 1) AS plan_id,
       coalesce((SELECT min(v.id) FROM srv v WHERE v.location = r.ServerLocation), 1) AS server_id,
       coalesce((SELECT min(g.id) FROM grp g WHERE g.name = r.Grouping), 1) AS grouping_id,
       r.ClientName AS name, r.SubscriptionMode AS sub_mode, r.DisconnectionMode AS dc_mode,
       r.ConnectionType AS conn_type, r.Password AS password, r.Note AS note, r.AccountName AS acc_name
FROM r"""


def _last(where: str) -> str:
    return f"""
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY AccountNumber ORDER BY src_ord DESC) AS k
                 FROM client WHERE AccountNumber IS NOT NULL AND ({where}))
  WHERE k = 1"""


WIDE_UPSERT_SUBSCRIPTIONS_SQL = wide_rows_sql(_last("TRUE"))

STREAM_WIDE_UPSERT_SQL = WIDE_UPSERT_SUBSCRIPTIONS_SQL
