"""Contact cell splitting and cleaning, and the per-record verdicts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators between numbers in one contact cell: semicolon-space,
# comma-space or slash. A bare comma does not split.
CONTACT_SEPARATORS = r"; |, |/"

# Stored numbers must be 6 to 15 characters long; no digit check.
MIN_CONTACT_LENGTH = 6
MAX_CONTACT_LENGTH = 15

# Code point flagged for manual name review: precomposed lower-case n with tilde.
ENYE = "ñ"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_contacts(c: Column | str) -> Column:
    """``array<string>`` of the parts of a contact cell, untrimmed, empties kept."""
    return F.split(_col(c), CONTACT_SEPARATORS, -1)


def _storable(part: Column) -> Column:
    return F.length(part).between(MIN_CONTACT_LENGTH, MAX_CONTACT_LENGTH)


def clean_mobile(c: Column | str) -> Column:
    """The stored mobile: the first part when storable, else NULL."""
    first = F.get(split_contacts(c), 0)
    return F.when(_storable(first), first)


def clean_mobile_alt(c: Column | str) -> Column:
    """The stored alternate mobile: the second part when storable, else NULL."""
    second = F.get(split_contacts(c), 1)
    return F.when(_storable(second), second)


def mobile_verdicts(c: Column | str) -> dict[str, Column]:
    """Typed log verdicts for the first and second contact parts.

    ``*_ok`` is never NULL; ``*_rejected`` holds the rejected text and is NULL
    when the part is storable or absent. A one-part cell has
    ``mobile_alt_ok = false`` and no alternate rejection.
    """
    parts = split_contacts(c)
    first, second = F.get(parts, 0), F.get(parts, 1)
    first_ok = F.coalesce(_storable(first), F.lit(False))
    second_ok = F.coalesce(_storable(second), F.lit(False))
    return {
        "mobile_ok": first_ok,
        "mobile_alt_ok": second_ok,
        "mobile_rejected": F.when(~first_ok, first),
        "mobile_alt_rejected": F.when(~second_ok, second),
    }


def contains_enye(c: Column | str) -> Column:
    """Whether a name holds the precomposed ``ñ``; NULL gives false."""
    return F.coalesce(_col(c).contains(ENYE), F.lit(False))
