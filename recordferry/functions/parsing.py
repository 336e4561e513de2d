"""Parsing of free-text legacy values: plan speed, integers, prices, dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Speed text: the first run of ASCII digits and the text after it up to the
# next digit.
QUANTITY_PATTERN = r"([0-9]+)([^0-9]*)"

# Integer text: optional surrounding white space, optional sign, ASCII digits.
INTEGER_TEXT_PATTERN = r"(?U)\A\s*([+-]?[0-9]+)\s*\z"

# Legacy entry date: month, '/' or '-', day (1-2 digits or a space and 1-9),
# the same separator, a 4- or 2-digit year.
MONTH_DAY_YEAR_PATTERN = r"\A([0-9]{1,2})([/-])([0-9]{1,2}| [1-9])\2([0-9]{4}|[0-9]{2})\z"

# ISO calendar date, as accepted by the normalized migration.
ISO_DATE_PATTERN = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})\z"

# Two-digit years from 69 up are 19xx, below are 20xx.
TWO_DIGIT_YEAR_PIVOT = 69


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_speed(c: Column | str) -> Column:
    """Integer speed: the first run of ASCII digits, 0 when there is none."""
    c = _col(c)
    digits = F.regexp_extract(c, QUANTITY_PATTERN, 1)
    return F.coalesce(F.when(digits != "", digits.try_cast("int")), F.lit(0))


def parse_unit(c: Column | str) -> Column:
    """Unit text right after the first digit run, untrimmed; '' without digits."""
    return F.coalesce(F.regexp_extract(_col(c), QUANTITY_PATTERN, 2), F.lit(""))


def integer_text_value(c: Column | str) -> Column:
    """The long value of an integer text, NULL when the text is not one."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT_PATTERN),
                  F.regexp_extract(c, INTEGER_TEXT_PATTERN, 1).try_cast("long"))


def int_or_default(c: Column | str, default: int = 0) -> Column:
    """Integer value of a text, or ``default`` when it is not integer text."""
    return F.coalesce(integer_text_value(c), F.lit(default).cast("long"))


def to_minor_units(c: Column | str) -> Column:
    """Integer price text times 100; NULL when the price cannot be loaded."""
    return F.try_multiply(integer_text_value(c), F.lit(100).cast("long"))


def plan_description(name: Column | str, speed: Column | str, unit: Column | str) -> Column:
    """``name speed unit`` joined by single spaces; NULL name gives NULL."""
    return F.concat(_col(name), F.lit(" "), _col(speed).cast("string"), F.lit(" "), _col(unit))


def _ymd_timestamp(year: Column, month: Column, day: Column) -> Column:
    return F.when(year >= 1, F.try_make_timestamp_ntz(
        year, month, day, F.lit(0), F.lit(0), F.lit(0)))


def parse_month_day_year(c: Column | str) -> Column:
    """Midnight of a month/day/year text, NULL when it is not a real date."""
    c = _col(c)
    month = F.regexp_extract(c, MONTH_DAY_YEAR_PATTERN, 1).try_cast("int")
    day = F.trim(F.regexp_extract(c, MONTH_DAY_YEAR_PATTERN, 3)).try_cast("int")
    year_text = F.regexp_extract(c, MONTH_DAY_YEAR_PATTERN, 4)
    short = year_text.try_cast("int")
    year = (F.when(F.length(year_text) == 2,
                   F.when(short >= TWO_DIGIT_YEAR_PIVOT, short + 1900).otherwise(short + 2000))
            .otherwise(short))
    return F.when(c.rlike(MONTH_DAY_YEAR_PATTERN), _ymd_timestamp(year, month, day))


def parse_iso_date(c: Column | str) -> Column:
    """Midnight of a ``yyyy-MM-dd`` text, NULL when it is not a real date."""
    c = _col(c)
    parts = [F.regexp_extract(c, ISO_DATE_PATTERN, i).try_cast("int") for i in (1, 2, 3)]
    return F.when(c.rlike(ISO_DATE_PATTERN), _ymd_timestamp(*parts))


def wall_clock(time: dt.datetime) -> Column:
    """A constant timestamp without zone. It is written as text, since a
    datetime literal would shift between the driver's and the session's zone."""
    return F.lit(time.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def parse_entry_date(c: Column | str, fallback: dt.datetime | Column | None = None) -> Column:
    """Entry timestamp by the month/day/year rule, else ``fallback``.

    This is the wide migration's rule: no ISO form, and a caller-supplied
    fallback time for values that do not parse.
    """
    parsed = parse_month_day_year(c)
    if fallback is None:
        return parsed
    if not isinstance(fallback, Column):
        fallback = wall_clock(fallback)
    return F.coalesce(parsed, fallback)


def parse_registration_date(c: Column | str) -> Column:
    """Date by the normalized migration's rule: month/day/year, else ISO, else NULL."""
    return F.coalesce(parse_month_day_year(c), parse_iso_date(c)).cast("date")
