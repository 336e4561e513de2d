"""Explicit-schema readers for a folder of exported tables.

A source folder holds one Parquet file or folder per table, named
``<table>.parquet``. Reading with the declared schema avoids inference and lets
Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from recordferry.sources import schemas


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one exported table with its declared schema."""
    schema = schema or schemas.SOURCE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(source_dir, name))


def read_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "client")


def read_plans(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "net_plan")


def read_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "group_manager")


def read_servers(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "servers")


def read_bills(spark: SparkSession, source_dir: str) -> DataFrame:
    """The printed-bill export, its amount column exposed as ``amount_due``."""
    bills = read_table(spark, source_dir, "bill_print")
    return bills.select("src_ord", "AccountNumber", "AccountName", "Type",
                        bills["AmountDue"].alias("amount_due"))


def read_target(spark: SparkSession, path: str | None, schema: T.StructType) -> DataFrame:
    """Current state of a target table, or a typed empty frame when absent."""
    if path is None:
        return spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # a table never written yet reads as empty
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def read_jdbc(spark: SparkSession, url: str, table: str, schema: T.StructType,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read a legacy table over JDBC, split on a numeric column when given.

    Legacy databases export every value as text; the declared schema's column
    order and names are applied after the read so downstream jobs see the same
    frame as from a Parquet export.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 1)))
    df = reader.load()
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
