"""First-wins and last-wins selection of one record per key.

The winner of each key is found with a narrow grouped ``min``/``max`` of the
order column -- a hash aggregate that runs partially on every map task, so a
key holding a large share of all records (such as a placeholder account)
reaches the shuffle as one row per task, not as a hot group. The winning
records are then taken with a semi-join on (key, order): the join key
includes the order column, so the rows of a hot key spread over all
partitions. The order column must be unique within a key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordferry.operators.joins import is_small
from recordferry.session import materialize

# Bitmaps of 4 KB that may be sent to every task; each marks 32,768 order values.
MOST_BITMAPS = 10_000


def _keyed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.where(reduce(and_, (F.col(k).isNotNull() for k in keys)))


def _winners(keyed: DataFrame, keys: Sequence[str], order: str, agg, count_as: str | None = None,
             exclude: DataFrame | None = None) -> DataFrame:
    """The keys with the order of their winning record."""
    aggs = [agg(order).alias(order)]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    winners = keyed.groupBy(*keys).agg(*aggs)
    # excluded keys go while the winners are still one narrow row per key
    return winners if exclude is None else winners.join(exclude, list(keys), "left_anti")


def _pick(df: DataFrame, keys: Sequence[str], order: str, agg, count_as: str | None,
          exclude: DataFrame | None = None) -> DataFrame:
    keys = list(keys)
    keyed = _keyed(df, keys)
    winners = _winners(keyed, keys, order, agg, count_as, exclude)
    if count_as:
        return keyed.join(winners, keys + [order], "inner").select(*df.columns, count_as)
    return keyed.join(winners, keys + [order], "left_semi").select(*df.columns)


def keep_first_unshuffled(df: DataFrame, keys: Sequence[str], order: str, exclude: DataFrame | None = None) -> DataFrame:
    """``keep_first`` for wide records, of which no two have the same ``order``.

    The winners are found from the keys alone and marked in bitmaps over
    ``order``, a long. Every task gets these, so no whole record is shuffled. If
    the values of ``order`` lie too far apart for that, the records are joined.
    """
    first = _winners(_keyed(df, keys), keys, order, F.min, exclude=exclude)
    marks = materialize(first.groupBy(F.bitmap_bucket_number(order).alias("_bucket"))
                        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(order)).alias("_bits")), "first-records")
    if not is_small(marks, MOST_BITMAPS):
        return keep_first(df, keys, order, exclude=exclude)
    position = F.bitmap_bit_position(order)
    byte = F.conv(F.hex(F.substring("_bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (df.join(F.broadcast(marks), F.bitmap_bucket_number(order) == F.col("_bucket"))
            .where(F.getbit(byte, (position % 8).cast("int")) == 1).select(*df.columns))


def keep_first(df: DataFrame, keys: Sequence[str], order: str,
               count_as: str | None = None, exclude: DataFrame | None = None) -> DataFrame:
    """One row per non-NULL key: the record with the smallest ``order``.

    Rows with a NULL key are left out. ``count_as`` adds the number of
    records of each key. Keys listed in ``exclude`` (a frame of key columns)
    are dropped before the winning records are fetched.
    """
    return _pick(df, keys, order, F.min, count_as, exclude)


def keep_last(df: DataFrame, keys: Sequence[str], order: str,
              count_as: str | None = None) -> DataFrame:
    """One row per non-NULL key: the record with the largest ``order``."""
    return _pick(df, keys, order, F.max, count_as)
