"""The column rules written as DuckDB SQL expressions.

The reference SQL of the jobs is built from these, so that each rule is
stated once in SQL as in the Spark code. RE2 has no back-references, so the
date rule lists one pattern per separator.
"""

from __future__ import annotations

WHITE_SPACE = (r"[\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
               r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")


def email_ok(x: str) -> str:
    return (f"coalesce(regexp_full_match({x}, "
            r"'[A-Za-z0-9_][A-Za-z0-9._%+-]*@[A-Za-z0-9.-]+\.[A-Za-z|]{1,6}[A-Za-z]'), false)")


def mobile_ok(x: str) -> str:
    ws = WHITE_SPACE
    return (f"coalesce(regexp_full_match({x}, "
            rf"'(?:\p{{Nd}}{{2}}{ws}?\p{{Nd}}{{3}}|0\p{{Nd}}{{3}}){ws}?\p{{Nd}}{{3}}{ws}?\p{{Nd}}{{4}}'), false)")


def speed(x: str) -> str:
    return (f"CASE WHEN regexp_matches(coalesce({x}, ''), '[0-9]') "
            f"THEN CAST(regexp_extract({x}, '([0-9]+)([^0-9]*)', 1) AS INTEGER) ELSE 0 END")


def unit(x: str) -> str:
    return (f"CASE WHEN regexp_matches(coalesce({x}, ''), '[0-9]') "
            f"THEN regexp_extract({x}, '([0-9]+)([^0-9]*)', 2) ELSE '' END")


def integer_value(x: str) -> str:
    return (rf"CASE WHEN regexp_full_match({x}, '\s*[+-]?[0-9]+\s*') "
            rf"THEN CAST(regexp_extract({x}, '([+-]?[0-9]+)', 1) AS BIGINT) END")


def mdy_date(x: str) -> str:
    """DATE of a month/day/year text, NULL when it does not parse."""
    yy = f"regexp_extract({x}, '([0-9]{{4}}|[0-9]{{2}})$', 1)"
    year = (f"(CASE WHEN length({yy}) = 2 THEN (CASE WHEN CAST({yy} AS INTEGER) >= 69 "
            f"THEN 1900 ELSE 2000 END) + CAST({yy} AS INTEGER) ELSE CAST({yy} AS INTEGER) END)")
    month = f"regexp_extract({x}, '^([0-9]{{1,2}})', 1)"
    day = f"trim(regexp_extract({x}, '^[0-9]{{1,2}}[/-]([0-9]{{1,2}}| [1-9])', 1))"
    shape = (f"(regexp_full_match({x}, '([0-9]{{1,2}})/([0-9]{{1,2}}| [1-9])/([0-9]{{4}}|[0-9]{{2}})') "
             f"OR regexp_full_match({x}, '([0-9]{{1,2}})-([0-9]{{1,2}}| [1-9])-([0-9]{{4}}|[0-9]{{2}})'))")
    return (f"CASE WHEN {shape} AND {year} >= 1 THEN try_cast(lpad(CAST({year} AS VARCHAR), 4, '0') "
            f"|| '-' || lpad({month}, 2, '0') || '-' || lpad({day}, 2, '0') AS DATE) END")


def iso_date(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"AND CAST(substr({x}, 1, 4) AS INTEGER) >= 1 THEN try_cast({x} AS DATE) END")


def registration_date(x: str) -> str:
    return f"coalesce({mdy_date(x)}, {iso_date(x)})"


def safe_pattern(x: str) -> str:
    """The pattern, or NULL when it ends in a lone backslash."""
    return rf"CASE WHEN regexp_full_match({x}, '(?s)(?:[^\\]|\\.)*\\') THEN NULL ELSE {x} END"


def ilike(name: str, pattern: str) -> str:
    return f"{name} ILIKE {pattern} ESCAPE '\\'"


def parts(x: str) -> str:
    return f"regexp_split_to_array({x}, '; |, |/')"


def storable(x: str) -> str:
    return f"coalesce(length({x}) BETWEEN 6 AND 15, false)"


PLAN_CANDIDATES = f"""
  SELECT row_number() OVER (ORDER BY src_ord) AS rank, src_ord, Name, Price, Tx, Rx,
         {speed('Speed')} AS speed, {unit('Speed')} AS unit,
         {integer_value('Price')} * 100 AS price_minor
  FROM net_plan"""

# Plans a normalized first load inserts.
NORMALIZED_PLANS = f"""
  SELECT rank AS id, Name AS name, Name || ' ' || CAST(speed AS VARCHAR) || ' ' || unit AS description,
         speed, unit, price_minor AS price, Tx AS tx, Rx AS rx
  FROM (SELECT *, row_number() OVER (PARTITION BY Name, speed, unit ORDER BY rank) AS k
        FROM ({PLAN_CANDIDATES}) WHERE Name IS NOT NULL AND price_minor IS NOT NULL)
  WHERE k = 1"""

# Plans a wide first load inserts, UNKNOWN first.
WIDE_PLANS = f"""
  SELECT id, name, description, speed, unit, price, tag, tx, rx
  FROM (SELECT *, CASE WHEN name IS NULL THEN 1
                       ELSE row_number() OVER (PARTITION BY name, speed, unit ORDER BY id) END AS k
        FROM (SELECT 1::BIGINT AS id, 'UNKNOWN' AS name, 'UNKNOWN' AS description, 0 AS speed,
                     'Mbps' AS unit, 0::BIGINT AS price, 'UNKNOWN' AS tag, '0' AS tx, '0' AS rx
              UNION ALL
              SELECT rank + 1, Name, Name, speed, unit, price_minor, Name, Tx, Rx
              FROM ({PLAN_CANDIDATES}) WHERE price_minor IS NOT NULL))
  WHERE k = 1"""

WIDE_SERVERS = """
  SELECT id, location, host_addr, port, "user", password
  FROM (SELECT *, CASE WHEN location IS NULL THEN 1
                       ELSE row_number() OVER (PARTITION BY location ORDER BY id) END AS k
        FROM (SELECT 1::BIGINT AS id, 'UNKNOWN' AS location, 'UNKNOWN' AS host_addr,
                     'UNKNOWN' AS port, 'UNKNOWN' AS "user", 'UNKNOWN' AS password
              UNION ALL
              SELECT row_number() OVER (ORDER BY src_ord) + 1, Location, Address, Port, "User", Password
              FROM servers))
  WHERE k = 1"""

WIDE_GROUPINGS = """
  SELECT id, name
  FROM (SELECT *, CASE WHEN name IS NULL THEN 1
                       ELSE row_number() OVER (PARTITION BY name ORDER BY id) END AS k
        FROM (SELECT 1::BIGINT AS id, 'UNKNOWN' AS name
              UNION ALL
              SELECT row_number() OVER (ORDER BY src_ord) + 1, Name FROM group_manager))
  WHERE k = 1"""


def first_records(where: str = "TRUE", existing: str | None = "subscription") -> str:
    """First record per non-NULL account among records passing ``where``,
    without accounts already in ``existing``."""
    anti = f"AND AccountNumber NOT IN (SELECT id FROM {existing} WHERE id IS NOT NULL)" if existing else ""
    return f"""
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY AccountNumber ORDER BY src_ord) AS first_k
    FROM client WHERE AccountNumber IS NOT NULL AND ({where}))
  WHERE first_k = 1 {anti}"""


def normalized_subscriptions(records: str) -> str:
    """Subscription rows of ``records`` (a relation of client rows)."""
    return f"""
  WITH plans AS ({NORMALIZED_PLANS}),
  r AS (SELECT *, {safe_pattern('Profile')} AS pat FROM ({records}))
  SELECT r.AccountNumber AS id, r.src_ord,
         coalesce((SELECT min(s.id) FROM subscription_status s WHERE s.status = r.Status), 1) AS status_id,
         coalesce((SELECT min(p.id) FROM plans p WHERE {ilike('p.name', 'r.pat')}), 0) AS plan_id,
         coalesce((SELECT min(t.id) FROM connection_type t WHERE t.name = r.ConnectionType), 1)
           AS connection_type_id,
         coalesce((SELECT min(t.id) FROM subscription_mode t WHERE t.name = r.SubscriptionMode), 1)
           AS subscription_mode_id,
         coalesce((SELECT min(t.id) FROM disconnection_mode t WHERE t.name = r.DisconnectionMode), 1)
           AS disconnection_mode_id,
         r.ClientName AS name, r.Note AS note, r.ServerLocation AS server_name,
         {registration_date('r.DateEntry')} AS registration_date,
         {registration_date('r.DateEntry')} AS activation_date
  FROM r"""
