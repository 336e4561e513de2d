"""Case-insensitive LIKE patterns written by users in a legacy column.

A pattern matches a whole name: '%' is any run of characters, '_' exactly one,
a backslash makes the next character literal, anything else matches itself.
Spark's LIKE rejects a backslash before an ordinary character, so such escapes
are reduced to the character itself; a pattern ending in a lone backslash can
match nothing and is reported as unusable instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An escape pair that Spark's LIKE accepts as is (escaped %, _ or backslash),
# or one that escapes an ordinary character and is reduced to that character.
_ESCAPE_PAIR = r"(\\[%_\\])|\\(.)"

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_usable_pattern(pattern: Column | str) -> Column:
    """False for NULL and for a pattern ending in a lone backslash."""
    p = _col(pattern)
    # backslashes at the end pair up from the left; an odd one escapes nothing
    last = F.length(p) - F.length(F.rtrim(p, F.lit("\\")))
    return p.isNotNull() & (last % 2 == 0)


def spark_like_pattern(pattern: Column | str) -> Column:
    """The equivalent pattern in the escape form Spark's LIKE accepts.

    Of a long run of ``%`` only the first, which may be escaped, and the last
    stay: each further one would multiply the ways to match.
    """
    short = F.regexp_replace(_col(pattern), F.lit("(?<=%)%(?=%)"), F.lit(""))
    return F.regexp_replace(short, F.lit("(?s)" + _ESCAPE_PAIR), F.lit("$1$2"))


def ilike_matches(name: Column | str, pattern: Column | str) -> Column:
    """Whether ``name`` matches the user pattern, ignoring case."""
    return F.ilike(_col(name), spark_like_pattern(pattern), F.lit("\\"))


def literal_runs(pattern: Column | str) -> Column:
    """Texts that every name matching ``pattern`` holds, in lower case: what
    stands between its wildcards and escaped characters."""
    return F.split(F.lower(spark_like_pattern(pattern)), r"(?s)\\.|[%_]")


def least_length(pattern: Column | str) -> Column:
    """Length of the shortest name that ``pattern`` can match."""
    characters = F.regexp_replace(spark_like_pattern(pattern), F.lit(r"(?s)\\(.)|%"), F.lit("$1"))
    return F.length(characters)
