"""Landing the legacy client export as a table for the migration jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordferry.operators.changes import export_changes, with_new_values
from recordferry.session import new_workspace
from recordferry.sources import schemas
from recordferry.sources.sinks import write_table
from recordferry.sources.tables import read_clients


def land_clients(spark: SparkSession, source_dir: str, target_path: str,
                 fmt: str = "parquet") -> DataFrame:
    """Copy the client export, read with its declared schema, to ``target_path``
    and return the landed table. Values are copied byte for byte; the row count
    is checked against the source."""
    clients = read_clients(spark, source_dir)
    write_table(clients, target_path, fmt=fmt, mode="errorifexists")
    landed = spark.read.schema(schemas.CLIENT).format(fmt).load(target_path) if fmt == "parquet" \
        else spark.read.schema(schemas.CLIENT).options(**_csv_options()).csv(target_path)
    source_rows, landed_rows = clients.count(), landed.count()
    if source_rows != landed_rows:
        raise RuntimeError(f"landed {landed_rows} rows of {source_rows}")
    return landed


def _csv_options() -> dict[str, str]:
    from recordferry.sources.sinks import CSV_OPTIONS
    return CSV_OPTIONS


def land_client_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The client export landed as a Parquet table in a fresh workspace."""
    return land_clients(spark, source_dir, new_workspace(spark, "client-landing"))


def client_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What was inserted, deleted, changed or moved between two client exports,
    with the names of the columns that a changed record differs in."""
    return (export_changes(old, new, "src_ord", "AccountNumber", schemas.CLIENT_COLUMNS)
            .withColumnsRenamed({"old_place": "old_src_ord", "new_place": "new_src_ord"}))


def land_client_changes(old: DataFrame, new: DataFrame, target_path: str) -> None:
    """Write the changes with the values of the new records, from which
    ``operators.changes.apply_changes`` makes the new export of the old."""
    changes = export_changes(old, new, "src_ord", "AccountNumber", schemas.CLIENT_COLUMNS)
    write_table(with_new_values(changes, new, "src_ord"), target_path, mode="errorifexists")
