"""Idempotent loads into keyed target tables.

* ``insert_if_absent`` -- load rows whose natural key is not yet present;
  within a batch the first row of a key wins; NULL keys never match, but a
  rerun does not add their rows again.
* ``insert_new`` -- the same for a required key: the rows actually inserted.
* ``upsert`` -- the last row of a key replaces the stored row wholly.
* ``with_unknown_member`` -- a seeded fallback row ahead of the source rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordferry.operators.dedup import keep_first, keep_first_unshuffled, keep_last


def _any_null(keys: Sequence[str]):
    cond = None
    for k in keys:
        c = F.col(k).isNull()
        cond = c if cond is None else cond | c
    return cond


def _present(existing: DataFrame | None, keys: Sequence[str],
             existing_keys: Sequence[str] | None = None) -> DataFrame | None:
    """The non-NULL keys of ``existing``, named as in the incoming rows."""
    if existing is None:
        return None
    existing_keys = list(existing_keys or keys)
    present = existing.select([F.col(e).alias(k) for e, k in zip(existing_keys, keys)])
    return present.where(~_any_null(keys))


def insert_if_absent(incoming: DataFrame, keys: Sequence[str], order: str,
                     existing: DataFrame | None = None,
                     existing_keys: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``incoming`` that a ``WHERE NOT EXISTS`` load would insert.

    Among rows sharing a non-NULL key only the first by ``order`` survives,
    and only if the key is not in ``existing``. Rows with any NULL key column
    match no other row of the batch and are all inserted, unless ``existing``
    holds an equal row from an earlier run.
    """
    keyed = keep_first(incoming, keys, order, exclude=_present(existing, keys, existing_keys))
    unkeyed = incoming.where(_any_null(keys))
    if existing is not None:
        # stored rows keep their id, so the order column takes no part
        same = [c for c in incoming.columns if c in existing.columns and c != order]
        stored = existing.select([F.col(c).alias(f"_stored_{c}") for c in same]).distinct()
        equal = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_stored_{c}")) for c in same))
        unkeyed = unkeyed.join(stored, equal, "left_anti")
    return keyed.unionByName(unkeyed)


def insert_new(incoming: DataFrame, keys: Sequence[str], order: str,
               existing: DataFrame | None = None,
               existing_keys: Sequence[str] | None = None, unshuffled: bool = False) -> DataFrame:
    """Rows an ``ON CONFLICT DO NOTHING`` insert adds: stored rows win, then
    the first row of the batch. Rows with a NULL key are not inserted.
    ``unshuffled`` takes them by ``keep_first_unshuffled``."""
    return (keep_first_unshuffled if unshuffled else keep_first)(incoming, keys, order, exclude=_present(existing, keys, existing_keys))


def upsert(existing: DataFrame, incoming: DataFrame, keys: Sequence[str],
           order: str) -> DataFrame:
    """New state after ``ON CONFLICT DO UPDATE``: the last incoming row of each
    key replaces the stored row wholly (NULLs overwrite); other rows stay."""
    latest = keep_last(incoming, keys, order).select(existing.columns)
    kept = existing.join(latest.select(*keys), list(keys), "left_anti")
    return kept.unionByName(latest)


def with_unknown_member(rows: DataFrame, unknown: dict, order: str,
                        unknown_order: int = 0) -> DataFrame:
    """``rows`` preceded by one fallback row, placed first in ``order``."""
    values = {**unknown, order: unknown_order}
    seed = rows.sparkSession.createDataFrame(
        [tuple(values.get(c) for c in rows.columns)], rows.schema)
    return seed.unionByName(rows)
