"""Giving items codes that nobody else has."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordferry.session import materialize

# With half of all codes taken, one item in 10**18 is left after these rounds.
MAX_ROUNDS = 60


def free_codes(items: DataFrame, item: str, code: Callable[[int], Column], taken: DataFrame) -> DataFrame:
    """``(item, code)`` for every distinct ``item``: no two share a code, and none
    is in the one column of ``taken``.

    ``code(round)`` makes an item's proposal for a round, such as a hash of both.
    Of those proposing one code the smallest item gets it; all others try again.
    The same items and taken codes always give the same result.
    """
    taken = taken.toDF("code").where("code IS NOT NULL").distinct()
    left, given = items.select(item).where(F.col(item).isNotNull()).distinct(), None
    for number in range(MAX_ROUNDS):
        proposed = materialize(left.select(item, code(number).alias("code")), "proposed-codes")
        free = proposed.join(taken, "code", "left_anti")
        if given is not None:
            free = free.join(given, "code", "left_anti")
        won = materialize(free.groupBy("code").agg(F.min(item).alias(item)).select(item, "code"), "codes")
        given = won if given is None else given.unionByName(won)
        left = materialize(proposed.join(won, item, "left_anti").select(item), "without-code")
        if left.isEmpty():
            return given
    raise RuntimeError("too few free codes for the items")
