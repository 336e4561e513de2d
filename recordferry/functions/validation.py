"""Whole-string validity rules for emails and mobile numbers.

``rlike`` searches rather than matches and ``$`` accepts a trailing newline,
so the patterns anchor with ``\\A`` and ``\\z``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Email: a letter, digit or '_' first; then letters, digits or . _ % + -; '@';
# a domain of letters, digits, '.' or '-'; '.'; a last label of 2-7 letters or
# '|', ending in a letter. ASCII only, untrimmed.
EMAIL_PATTERN = r"\A[A-Za-z0-9_][A-Za-z0-9._%+-]*@[A-Za-z0-9.-]+\.[A-Za-z|]{1,6}[A-Za-z]\z"

# Mobile: 2 digits, optional space, 3 digits -- or '0' and 3 digits -- then
# optional space, 3 digits, optional space, 4 digits. Digits and white space
# include non-ASCII ones (full-width digits count). A '+' prefix fails.
MOBILE_PATTERN = r"(?U)\A(?:\d{2}\s?\d{3}|0\d{3})\s?\d{3}\s?\d{4}\z"
# The same, with an optional '+' before the form that starts with two digits.
INTERNATIONAL_MOBILE_PATTERN = MOBILE_PATTERN.replace(r"(?:\d{2}", r"(?:\+?\d{2}")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_email(c: Column | str) -> Column:
    """True when the whole value is a usable email address; NULL is false."""
    return F.coalesce(_col(c).rlike(EMAIL_PATTERN), F.lit(False))


def is_valid_mobile(c: Column | str, allow_plus: bool = False) -> Column:
    """True when the whole value is one mobile number; NULL is false.
    ``allow_plus`` also takes numbers written with a ``+`` and country code."""
    pattern = INTERNATIONAL_MOBILE_PATTERN if allow_plus else MOBILE_PATTERN
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))
