"""Consecutive ids in a total order, computed without a single-task window.

``row_number()`` over an unpartitioned window moves every row through one
task. Instead the rows are range-partitioned on the order column, sorted
within each partition and written to a staging table together with their
partition and position (``monotonically_increasing_id`` holds both). Counts and
ids are then taken from that one table: range boundaries are sampled anew each
time a plan runs, so offsets counted in one run would not fit another. The
counts -- one row per partition, a bounded table -- are broadcast back as
offsets. The order column must be unique so that ids do not depend on how rows
land in partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordferry.session import materialize

_POSITION_BITS = 33


def with_sequence(df: DataFrame, order: str, out: str = "seq", start: int = 1,
                  partitions: int | None = None) -> DataFrame:
    """``df`` plus ``out`` = ``start`` + number of rows with a smaller ``order``."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n, F.col(order)).sortWithinPartitions(order)
                         .withColumn("_place", F.monotonically_increasing_id()), "sequence")
    part = F.shiftright("_place", _POSITION_BITS)
    counts = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_place").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    # one row per partition: a bounded side, safe to broadcast
    joined = ranged.join(F.broadcast(offsets), part == F.col("_part"))
    return joined.select(*df.columns, (F.col("_offset") + position + F.lit(start)).cast("long").alias(out))
