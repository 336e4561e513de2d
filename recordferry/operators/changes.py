"""What changed between two exports of one table, and its replay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordferry.operators.sequence import with_sequence
from recordferry.session import materialize


def _numbered(records: DataFrame) -> DataFrame:
    """``(place, record, copy)``: equal records numbered by place. All records
    are ranked together, so very many copies of one spread over all tasks."""
    ranked = with_sequence(records.withColumn("_order", F.struct("record", "place")), "_order", out="_rank")
    firsts = ranked.groupBy("record").agg(F.min("_rank").alias("_first"))
    return ranked.join(firsts, "record").select("record", (F.col("_rank") - F.col("_first")).alias("copy"), "place", "key")


def export_changes(old: DataFrame, new: DataFrame, place: str, key: str, columns: Sequence[str]) -> DataFrame:
    """``(change, old_place, new_place, changed_columns)`` of the records that
    differ between two exports.

    Records are equal if all ``columns`` are, NULLs included; each is used once.
    Equal records at the same ``place`` are no change; further equal ones are
    ``moved``, the first to the first. If a ``key`` then has one record left in
    each export, these are one ``changed`` record. All others were ``deleted``
    from the old or ``inserted`` in the new export. ``place`` is unique.
    """
    def records(export: DataFrame) -> DataFrame:
        content = F.sha2(F.to_json(F.struct(*columns)), 256)
        return materialize(export.select(F.col(place).alias("place"), F.col(key).alias("key"), content.alias("record")), "records")

    before, after = records(old), records(new)
    same = ["place", "record"]
    a = _numbered(before.join(after, same, "left_anti")).select("record", "copy", F.col("place").alias("old_place"), F.col("key").alias("old_key"))
    b = _numbered(after.join(before, same, "left_anti")).select("record", "copy", F.col("place").alias("new_place"), F.col("key").alias("new_key"))
    paired = materialize(a.join(b, ["record", "copy"], "full").drop("record", "copy"), "pairs")
    moved = paired.where("old_place IS NOT NULL AND new_place IS NOT NULL")
    rest = paired.where("old_place IS NULL OR new_place IS NULL")
    # one record left on each side: the smallest place is the only one
    single = (rest.withColumn("key", F.coalesce("old_key", "new_key")).where("key IS NOT NULL").groupBy("key")
              .agg(F.count("old_place").alias("olds"), F.count("new_place").alias("news"),
                   F.min("old_place").alias("old_place"), F.min("new_place").alias("new_place"))
              .where("olds = 1 AND news = 1").select("old_place", "new_place"))
    single = materialize(single, "changed")

    def values(export: DataFrame, side: str) -> DataFrame:
        return export.select(F.col(place).alias(f"{side}_place"), F.struct(*columns).alias(f"_{side}"))

    differing = F.array_compact(F.array(*(F.when(~F.col(f"_old.`{c}`").eqNullSafe(F.col(f"_new.`{c}`")), F.lit(c)) for c in columns)))
    changed = (single.join(values(old, "old"), "old_place").join(values(new, "new"), "new_place")
               .select(F.lit("changed").alias("change"), "old_place", "new_place", differing.alias("changed_columns")))
    others = (rest.join(single.select("old_place"), "old_place", "left_anti").join(single.select("new_place"), "new_place", "left_anti")
              .select(F.when(F.col("old_place").isNull(), "inserted").otherwise("deleted").alias("change"), "old_place", "new_place"))
    return (moved.select(F.lit("moved").alias("change"), "old_place", "new_place").union(others)
            .unionByName(changed, allowMissingColumns=True))


def with_new_values(changes: DataFrame, new: DataFrame, place: str) -> DataFrame:
    """``changes`` with the values of the new records, as they are passed on."""
    return changes.join(new.withColumnRenamed(place, "new_place"), "new_place", "left")


def apply_changes(old: DataFrame, changes: DataFrame, place: str) -> DataFrame:
    """The new export: ``old`` after ``changes`` that carry the new values."""
    gone = changes.where("old_place IS NOT NULL").select(F.col("old_place").alias(place))
    come = changes.where("new_place IS NOT NULL").withColumnRenamed("new_place", place).select(old.columns)
    return old.join(gone, place, "left_anti").select(old.columns).unionByName(come)
