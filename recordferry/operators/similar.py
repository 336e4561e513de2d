"""Texts within a few edits of each other, found without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _part(text: Column, length: Column, number: Column, parts: int, shift: Column | int = 0) -> Column:
    """Part ``number`` of a text of ``length`` characters cut into ``parts``, or
    what ``text`` holds ``shift`` characters further on."""
    start = F.floor(number * length / parts).cast("int")
    stop = F.floor((number + 1) * length / parts).cast("int")
    at = start + shift
    return F.when((at >= 0) & (at + stop - start <= F.length(text)), F.substring(text, at + 1, stop - start))


def within_edits(texts: DataFrame, names: DataFrame, most: int = 2) -> DataFrame:
    """``(text, name, distance)`` for every text of ``texts (text)`` and name of
    ``names (name)`` that at most ``most`` insertions, deletions or replacements
    of characters turn into each other.

    A name is cut into ``most + 1`` parts, of which such edits leave one whole,
    moved by at most ``most`` characters. Texts look for the parts of names of
    about their length, a fixed number of keys however long a text is, and only
    pairs that share a part are compared. Texts and names should be distinct.
    """
    parts, shifts = F.array(*(F.lit(i) for i in range(most + 1))), F.array(*(F.lit(i) for i in range(-most, most + 1)))
    length = F.length("name")
    known = names.select("name", F.explode(F.transform(parts, lambda i: F.struct(
        length.alias("length"), i.alias("number"), _part(F.col("name"), length, i, most + 1).alias("part")))).alias("key"))
    lengths = F.filter(F.transform(shifts, lambda more: F.length("text") + more), lambda n: n >= 0)
    keys = F.flatten(F.transform(lengths, lambda n: F.flatten(F.transform(parts, lambda i: F.transform(
        shifts, lambda shift: F.struct(n.alias("length"), i.alias("number"), _part(F.col("text"), n, i, most + 1, shift).alias("part")))))))
    sought = texts.select("text", F.explode(F.array_distinct(F.filter(keys, lambda key: key["part"].isNotNull()))).alias("key"))
    pairs = known.join(sought, "key").select("text", "name").distinct()
    return pairs.withColumn("distance", F.levenshtein("text", "name", most)).where("distance >= 0")
