"""Keys that tell all rows apart, and gapless positions within groups that may
hold any share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordferry.session import materialize

BUCKETS = 512


def with_row_keys(df: DataFrame) -> DataFrame:
    """``df`` plus ``_row``, a long of its own for every row, repeated rows and
    rows without an id included. Staged, so that all later steps read the same
    keys."""
    return materialize(df.withColumn("_row", F.monotonically_increasing_id()), "rows")


def number_within(df: DataFrame, group: str, keys: list[str], out: str, buckets: int = BUCKETS) -> DataFrame:
    """``df`` plus ``out``: 0, 1, 2, ... within each ``group``.

    Rows are spread over ``buckets`` by the hash of ``keys``, so a group that
    holds a third of all rows is numbered by many tasks. A count per (group,
    bucket) gives each bucket its offset; those counts are at most ``buckets``
    rows per group, so ``group`` must have a bounded number of values.
    Order within a group: bucket, then ``keys``. Rows with equal keys are
    numbered in any order, so keys should tell different rows apart.
    """
    bucketed = df.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))
    counts = bucketed.groupBy(F.col(group).alias("_group"), F.col("_bucket").alias("_b")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_group").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_group", "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(group, "_bucket").orderBy(*keys)
    return (bucketed.withColumn("_row", F.row_number().over(within))
            .join(F.broadcast(offsets), F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_b")))
            .withColumn(out, (F.col("_offset") + F.col("_row") - 1).cast("long"))
            .drop("_bucket", "_group", "_b", "_offset", "_row"))
