"""Per-record cleaning results, one output row per source row.

These expose each cleaning rule of the migrations on its own, so the rules can
be reviewed against the whole export before a migration runs. All are narrow
projections: no shuffle, columns pruned at the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordferry.functions import contacts, parsing, validation
from recordferry.sources.tables import read_bills, read_clients, read_plans

# Fallback entry time of the wide migration when a date does not parse.
DEFAULT_AS_OF = dt.datetime(2023, 6, 30, 0, 0, 0)


def email_validity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every client email with its validity under the migration's rule."""
    c = read_clients(spark, source_dir)
    return c.select("src_ord", "Email", validation.is_valid_email("Email").alias("is_valid"))


def mobile_validity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every contact cell with whether it is one valid mobile number."""
    c = read_clients(spark, source_dir)
    return c.select("src_ord", "ContactNumber",
                    validation.is_valid_mobile("ContactNumber").alias("is_valid"))


def plan_speed_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each catalog plan's speed text parsed into integer speed and unit."""
    p = read_plans(spark, source_dir)
    return p.select("src_ord", p["Speed"].alias("speed_text"), parsing.parse_speed("Speed").alias("speed"),
                    parsing.parse_unit("Speed").alias("unit"))


def plan_tx_rx_integers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upload and download figures as integers, 0 when unparseable."""
    p = read_plans(spark, source_dir)
    return p.select("src_ord", parsing.int_or_default("Tx").alias("tx"),
                    parsing.int_or_default("Rx").alias("rx"))


def plan_price_minor_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price in integer hundredths, and whether the price cannot be loaded."""
    p = read_plans(spark, source_dir)
    minor = parsing.to_minor_units("Price")
    return p.select("src_ord", "Price", minor.alias("price_minor"),
                    minor.isNull().alias("rejected"))


def plan_descriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Display description ``name speed unit`` of each catalog plan."""
    p = read_plans(spark, source_dir)
    return p.select("src_ord", parsing.plan_description(
        "Name", parsing.parse_speed("Speed"), parsing.parse_unit("Speed")).alias("description"))


def entry_dates(clients: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    parsed = parsing.parse_month_day_year("DateEntry")
    return clients.select("src_ord", "DateEntry",
                          F.coalesce(parsed, parsing.wall_clock(as_of)).alias("entry_ts"),
                          parsed.isNotNull().alias("parsed"))


def entry_date_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entry timestamps by the wide migration's rule, with its fallback time."""
    return entry_dates(read_clients(spark, source_dir))


def split_contact_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each contact cell split into its parts at the legacy separators."""
    c = read_clients(spark, source_dir)
    return c.select("src_ord", contacts.split_contacts("ContactNumber").alias("parts"))


def clean_contact_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mobile and alternate mobile the migration stores for each record."""
    c = read_clients(spark, source_dir)
    return c.select("src_ord", contacts.clean_mobile("ContactNumber").alias("mobile"),
                    contacts.clean_mobile_alt("ContactNumber").alias("mobile_alt"))


def clean_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored email (the address, or ``N/A``) and the rejected text."""
    c = read_clients(spark, source_dir)
    ok = validation.is_valid_email("Email")
    return c.select("src_ord", F.when(ok, F.col("Email")).otherwise(F.lit("N/A")).alias("email"),
                    F.when(~ok, F.col("Email")).alias("email_rejected"))


def enye_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names holding the precomposed ``ñ``, for manual review."""
    c = read_clients(spark, source_dir)
    return c.select("src_ord", contacts.contains_enye("ClientName").alias("with_enye"))


def scan_bills(spark: SparkSession, source_dir: str) -> DataFrame:
    """The printed-bill export with its four columns, amount as text."""
    return read_bills(spark, source_dir)
