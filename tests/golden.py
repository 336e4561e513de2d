"""A tiny hand-written legacy export (made up for the tests) and helpers."""

from recordferry.sources import schemas
from recordferry.sources.schemas import CLIENT_COLUMNS

PLANS = [
    (1, "Basic", "10Mbps", "999", "10", "10"),
    (2, "Fiber 25", "25 Mbps", "1499", "25M", "25M"),
    (3, "Basic", "10Mbps", "1099", "10", "10"),
    (4, "Basic", "20Mbps", "1299", "20", "20"),
    (5, "Promo", "Unlimited", "500", "", ""),
]
SERVERS = [(1, "NORTH", "n.example.net", "8728", "admin", "pw-n"),
           (2, "SOUTH", "s.example.net", "8728", "admin", "pw-s"),
           (3, "NORTH", "n2.example.net", "8729", "ops", "pw-n2")]
GROUPS = [(1, "G1", "Retail"), (2, "G2", "Business")]
CLIENTS = [
    dict(src_ord=1, AccountNumber="A1", ClientName="Ana Peña", ServerLocation="NORTH",
         Grouping="Business", Email="ana@example.com", ContactNumber="09170000001",
         DateEntry="3/7/2021", Status="Active", Profile="basic"),
    dict(src_ord=2, AccountNumber="A2", ClientName="BEN PEÑA", ServerLocation="SOUTH",
         Grouping="Retail", Email="N/A", ContactNumber="123, 09180000002",
         DateEntry="03-07-21", Status="Suspended", Profile="fiber_25"),
    dict(src_ord=3, AccountNumber="A1", ClientName="Ana Cruz", ServerLocation="SOUTH",
         Grouping="Retail", Email="ana2@example.com", ContactNumber="+639170000001",
         DateEntry="1/1/69", Status="Active", Profile="Promo"),
    dict(src_ord=4, AccountNumber="A3", ClientName="Cy Lim", ServerLocation="EAST",
         Grouping="Retail", Email="", ContactNumber="", DateEntry="unknown", Status="Closed",
         Profile="Gold"),
]
STATUSES = [(1, "Unknown"), (2, "Active"), (3, "Suspended"), (8, "Unmapped")]
SUBSCRIPTION_MODES = [(1, "Unknown"), (2, "Prepaid"), (3, "Postpaid")]
DISCONNECTION_MODES = [(1, "Unknown"), (2, "Auto"), (3, "Manual")]
CONNECTION_TYPES = [(1, "Unknown"), (2, "Fiber"), (3, "Wireless")]
# a portal user that already exists for A2; the hash is made up
USERS = [(7, "A2", "$2b$06$existingexistingexistingexistingexistingexistingexist", None, None, True)]


def client_row(values: dict) -> tuple:
    base = {c: f"{c.lower()}-{values['src_ord']}" for c in CLIENT_COLUMNS}
    base.update(AuthenticationMode="PPPoE", SubscriptionMode="Prepaid",
                DisconnectionMode="Auto", ConnectionType="Fiber")
    base.update(values)
    return tuple([base["src_ord"]] + [base[c] for c in CLIENT_COLUMNS])


def write_source(spark, path: str, clients=None, users=USERS) -> str:
    tables = {
        "client": ([client_row(c) for c in (clients or CLIENTS)], schemas.CLIENT),
        "net_plan": (PLANS, schemas.NET_PLAN),
        "servers": (SERVERS, schemas.SERVERS),
        "group_manager": (GROUPS, schemas.GROUP_MANAGER),
        "subscription_status": (STATUSES, schemas.SUBSCRIPTION_STATUS),
        "subscription_mode": (SUBSCRIPTION_MODES, schemas.CODE_TABLE),
        "disconnection_mode": (DISCONNECTION_MODES, schemas.CODE_TABLE),
        "connection_type": (CONNECTION_TYPES, schemas.CODE_TABLE),
        "subscription": ([], schemas.SUBSCRIPTION),
        "subscriber_detail": ([], schemas.SUBSCRIBER_DETAIL),
        "portal_user": (users, schemas.PORTAL_USER),
        "bill_print": ([(1, "A1", "user1", "Residential", "1,299.00"),
                        (2, None, None, "Residential", "N/A")], schemas.BILL_PRINT),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return path
