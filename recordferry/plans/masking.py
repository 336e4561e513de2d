"""A copy of the client export and the printed bills without personal data.

Equal values get equal masks, in both tables, so the copy joins and repeats as the
original does, and every mask passes or fails the contact rules as its original
did. Masks come from a secret: without it nobody can compute them from guessed
values, and with the same secret later copies get the same masks, except for
valid mobile numbers, which must also differ from all numbers in the export.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordferry.functions import contacts, validation
from recordferry.operators.codes import free_codes
from recordferry.plans.normalized import PLACEHOLDER_ACCOUNT
from recordferry.session import releases_staging
from recordferry.sources import schemas
from recordferry.sources.sinks import write_table
from recordferry.sources.tables import read_clients, read_table, table_path

MASKED_COLUMNS = ("AccountNumber", "AccountName", "ClientName", "Address", "Facebook", "ContactNumber", "Email", "Note",
                  "IPaddress", "Password")
STORABLE = contacts.MAX_CONTACT_LENGTH
MASK_LENGTH = 24  # characters of 6 bits


def _with_secret(table: DataFrame, secret: str) -> DataFrame:
    """The secret as a column: a literal would appear in plans and event logs."""
    return table.join(F.broadcast(table.sparkSession.createDataFrame([(secret,)], "_secret string")))


def _token(column: str) -> Column:
    """43 letters, digits, ``_`` and ``-`` from the secret, the column and its value."""
    inner = F.sha2(F.concat(F.lit("value:"), F.col("_secret"), F.lit(f":{column}:"), F.col(column)), 256)
    digest = F.unhex(F.sha2(F.concat(F.lit("mask:"), F.col("_secret"), inner), 256))
    return F.substring(F.translate(F.base64(digest), "/+", "_-"), 1, 43)


def _mask(column: str) -> Column:
    """The mask of a value that is not a valid mobile number."""
    token, value = _token(column), F.col(column)
    mask = F.substring(token, 1, MASK_LENGTH)
    if column == "ClientName":
        mask = F.when(contacts.contains_enye(column), F.concat(F.lit(contacts.ENYE), mask)).otherwise(mask)
    elif column == "Email":
        mask = F.when(validation.is_valid_email(column), F.concat(F.lit("u"), mask, F.lit("@masked.invalid"))).otherwise(mask)
    elif column == "ContactNumber":
        verdicts = contacts.mobile_verdicts(column)
        first = F.when(verdicts["mobile_ok"], F.substring(token, 1, STORABLE)).otherwise(mask)
        mask = F.concat(first, F.when(verdicts["mobile_alt_ok"], F.concat(F.lit("/"), F.substring(token, -STORABLE, STORABLE))).otherwise(""))
    kept = value == ""
    if column == "AccountNumber":
        kept = kept | (value == PLACEHOLDER_ACCOUNT)
    return F.when(kept, value).when(value.isNotNull(), mask)


def _mobile_masks(clients: DataFrame) -> DataFrame:
    """``(_number_token, _mobile)``: a free mobile number for every valid one. Only
    tokens and masks are staged, no number of the export."""
    def number(attempt: int) -> Column:
        digits = F.conv(F.substring(F.sha2(F.concat("_number_token", F.lit(f":{attempt}")), 256), 1, 15), 16, 10)
        return F.lpad(F.substring(digits, -12, 12), 12, "0")

    valid = clients.where(validation.is_valid_mobile("ContactNumber")).select(_token("ContactNumber").alias("_number_token"))
    return free_codes(valid, "_number_token", number, clients.select("ContactNumber")).withColumnRenamed("code", "_mobile")


def masked_clients(clients: DataFrame, secret: str) -> DataFrame:
    """The client export with its personal columns masked; NULL, empty texts and
    the placeholder account stay."""
    keyed = _with_secret(clients, secret)
    mobiles = _mobile_masks(keyed)
    keyed = keyed.withColumn("_token", F.when(validation.is_valid_mobile("ContactNumber"), _token("ContactNumber")))
    masks = {c: _mask(c) for c in MASKED_COLUMNS}
    masks["ContactNumber"] = F.coalesce("_mobile", masks["ContactNumber"])
    return (keyed.join(mobiles, F.col("_token") == F.col("_number_token"), "left")
            .select(*(masks[c].alias(c) if c in masks else F.col(c) for c in schemas.CLIENT.fieldNames())))


def masked_bills(bills: DataFrame, secret: str) -> DataFrame:
    """The printed bills with accounts masked as in the client export."""
    masked = {"AccountNumber", "AccountName"}
    return _with_secret(bills, secret).select(*(
        _mask(c).alias(c) if c in masked else F.col(c) for c in schemas.BILL_PRINT.fieldNames()))


@releases_staging
def write_masked_export(spark: SparkSession, source_dir: str, out_dir: str, secret: str) -> None:
    """Write the masked client export and bills as tables of a new source folder."""
    write_table(masked_clients(read_clients(spark, source_dir), secret), table_path(out_dir, "client"), mode="errorifexists")
    write_table(masked_bills(read_table(spark, source_dir, "bill_print"), secret), table_path(out_dir, "bill_print"), mode="errorifexists")


def masked_client_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The client export without personal data, under a secret that nobody keeps."""
    return masked_clients(read_clients(spark, source_dir), secrets.token_hex(32))
