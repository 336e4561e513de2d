"""Declared schemas of the legacy exports, the code tables and the targets.

Legacy exports keep their original column names and carry every value as raw
text; ``src_ord`` is the export's scan position and decides which record is
"first" or "last".
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 27 legacy client columns, in export order.
CLIENT_COLUMNS = [
    "AccountName", "ClientName", "ServerLocation", "Address", "Facebook",
    "ContactNumber", "Email", "DateEntry", "NetPlan", "AmountDue", "DueDate",
    "LatestReceipt", "Status", "PaymentStatus", "Note", "LatestBilling",
    "SubscriptionCover", "IPaddress", "Balance", "Password", "Grouping",
    "ConnectionType", "AccountNumber", "Profile", "DisconnectionMode",
    "SubscriptionMode", "AuthenticationMode",
]

# Columns of the contact audit reports, in report order.
CONTACT_REPORT_COLUMNS = [
    "AccountNumber", "AccountName", "ClientName", "Facebook", "ContactNumber", "Email",
]


def _text_table(columns: list[str]) -> T.StructType:
    return T.StructType(
        [T.StructField("src_ord", T.LongType(), False)]
        + [T.StructField(c, T.StringType(), True) for c in columns])


def _struct(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in spec])


CLIENT = _text_table(CLIENT_COLUMNS)
NET_PLAN = _text_table(["Name", "Speed", "Price", "Tx", "Rx"])
GROUP_MANAGER = _text_table(["GroupCode", "Name"])
SERVERS = _text_table(["Location", "Address", "Port", "User", "Password"])
BILL_PRINT = _text_table(["AccountNumber", "AccountName", "Type", "AmountDue"])

SUBSCRIPTION_STATUS = _struct([("id", T.LongType()), ("status", T.StringType())])
CODE_TABLE = _struct([("id", T.LongType()), ("name", T.StringType())])

S, L, D, TS = T.StringType(), T.LongType(), T.DateType(), T.TimestampNTZType()

# Normalized target schema.
SUBSCRIPTION = _struct([
    ("id", S), ("status_id", L), ("plan_id", L), ("connection_type_id", L),
    ("subscription_mode_id", L), ("disconnection_mode_id", L), ("name", S),
    ("note", S), ("server_name", S), ("registration_date", D), ("activation_date", D)])
SUBSCRIBER_DETAIL = _struct([
    ("id", S), ("email", S), ("mobile", S), ("mobile_alt", S),
    ("facebook_url", S), ("address", S)])
SUBSCRIPTION_PROFILE = _struct([("id", S), ("mode", S), ("username", S), ("password", S)])
SUBSCRIPTION_INSTALLATION = _struct([("id", S), ("date", D), ("address", S)])
ASSIGNED_ACCOUNT = _struct([("customer_key", S), ("account", S)])
PLAN = _struct([
    ("id", L), ("name", S), ("description", S), ("speed", T.IntegerType()),
    ("unit", S), ("price", L), ("tx", S), ("rx", S)])
SERVER = _struct([
    ("name", S), ("location", S), ("host", S), ("port", S), ("username", S), ("password", S)])
GROUPING = _struct([("name", S)])
PORTAL_USER = _struct([
    ("id", L), ("username", S), ("password", S), ("email", S), ("phone", S),
    ("verified", T.BooleanType())])
USER_SUBSCRIPTION = _struct([("user_id", L), ("subscription_id", S)])
USER_ROLE = _struct([("user_id", L), ("role_id", L)])

# What every run logs of each record; no passwords.
B = T.BooleanType()
IMPORT_LOG = _struct([
    ("src_ord", L), ("AccountNumber", S), ("AccountName", S), ("ClientName", S), ("with_enye", B),
    ("mobile_ok", B), ("mobile_alt_ok", B), ("email_ok", B), ("mobile_rejected", S),
    ("mobile_alt_rejected", S), ("email_rejected", S), ("date_rejected", S)])

# Wide target schema.
WIDE_PLAN = _struct([
    ("id", L), ("name", S), ("description", S), ("speed", T.IntegerType()),
    ("unit", S), ("price", L), ("tag", S), ("tx", S), ("rx", S)])
WIDE_GROUPING = _struct([("id", L), ("name", S)])
WIDE_SERVER = _struct([
    ("id", L), ("location", S), ("host_addr", S), ("port", S), ("user", S), ("password", S)])
WIDE_SUBSCRIPTION = _struct([
    ("id", S), ("src_ord", L), ("email", S), ("billing_address", S), ("fb_link", S),
    ("cpnum_1", S), ("status_id", L), ("date_created", TS), ("date_updated", TS),
    ("reg_date", TS), ("installation_address", S), ("plan_id", L), ("server_id", L),
    ("grouping_id", L), ("name", S), ("sub_mode", S), ("dc_mode", S), ("conn_type", S),
    ("password", S), ("note", S), ("acc_name", S)])

# Every table the jobs read from a source folder, by file name.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "client": CLIENT,
    "net_plan": NET_PLAN,
    "group_manager": GROUP_MANAGER,
    "servers": SERVERS,
    "bill_print": BILL_PRINT,
    "subscription_status": SUBSCRIPTION_STATUS,
    "subscription_mode": CODE_TABLE,
    "disconnection_mode": CODE_TABLE,
    "connection_type": CODE_TABLE,
    "subscription": SUBSCRIPTION,
    "subscriber_detail": SUBSCRIBER_DETAIL,
    "portal_user": PORTAL_USER,
}
