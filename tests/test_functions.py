"""Column rules on hand-written values, including NULL and odd text."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from recordferry.functions import contacts, parsing, patterns, validation


def _eval(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


# made-up addresses for the test
VALID_EMAILS = ["ana@example.com", "_a.b+c@x-y.example.org", "a@example.c|m", "A@EXAMPLE.COM"]
INVALID_EMAILS = ["a@example.co|", ".a@example.com", "a@example.c", "a@example.abcdefgh",
                  " a@example.com", "a@example.com\n", "peña@example.com", "N/A", "", None,
                  "a@@example.com", "a@example.com b@example.com"]


def test_email_rule(spark):
    got = _eval(spark, VALID_EMAILS + INVALID_EMAILS, validation.is_valid_email)
    assert got == [True] * len(VALID_EMAILS) + [False] * len(INVALID_EMAILS)


# made-up phone numbers for the test
VALID_MOBILES = ["09170000001", "0917 000 0001", "639170000001", "63 917 000 0001",
                 "０９１７０００００００１", "0917 000 0001"]
INVALID_MOBILES = ["+639170000001", "9170000001", "0917-000-0001", "09170000001/09180000002",
                   "", None, "09170000001\n", "no phone", "0917  000 0001"]


def test_mobile_rule(spark):
    got = _eval(spark, VALID_MOBILES + INVALID_MOBILES, validation.is_valid_mobile)
    assert got == [True] * len(VALID_MOBILES) + [False] * len(INVALID_MOBILES)


@pytest.mark.parametrize("text,speed,unit", [
    ("25Mbps", 25, "Mbps"), ("25 Mbps", 25, " Mbps"), ("up to 50Mbps", 50, "Mbps"),
    ("1.5Mbps", 1, "."), ("10M/5M", 10, "M/"), ("100", 100, ""), ("Unlimited", 0, ""),
    ("", 0, ""), (None, 0, ""), ("١٠Mbps", 0, ""),
])
def test_speed_and_unit(spark, text, speed, unit):
    df = spark.createDataFrame([(text,)], "v string")
    row = df.select(parsing.parse_speed("v"), parsing.parse_unit("v")).first()
    assert (row[0], row[1]) == (speed, unit)


def test_integers_and_prices(spark):
    values = [" 12 ", "10M", "999.50", "", None, "+7", "-3", "1,299", "1_000"]
    assert _eval(spark, values, parsing.int_or_default) == [12, 0, 0, 0, 0, 7, -3, 0, 0]
    assert _eval(spark, values, parsing.to_minor_units) == [
        1200, None, None, None, None, 700, -300, None, None]


def test_description_keeps_trailing_space(spark):
    df = spark.createDataFrame([("Promo", "Unlimited"), (None, "5Mbps")], "n string, s string")
    got = [r[0] for r in df.select(parsing.plan_description(
        "n", parsing.parse_speed("s"), parsing.parse_unit("s"))).collect()]
    assert got == ["Promo 0 ", None]


DATES = [
    ("03/07/2021", dt.datetime(2021, 3, 7)), ("3/7/21", dt.datetime(2021, 3, 7)),
    ("3-7-2021", dt.datetime(2021, 3, 7)), ("03-07-21", dt.datetime(2021, 3, 7)),
    ("3/ 7/2021", dt.datetime(2021, 3, 7)), ("1/1/68", dt.datetime(2068, 1, 1)),
    ("1/1/69", dt.datetime(1969, 1, 1)), ("2/29/00", dt.datetime(2000, 2, 29)),
    ("2/30/2021", None), ("13/1/2021", None), ("3/7-2021", None), ("2021-03-07", None),
    ("3/7/2021 10:00", None), ("1/1/0000", None), ("", None), (None, None), ("unknown", None),
    ("3/7/2021\n", None),
]


def test_month_day_year(spark):
    got = _eval(spark, [d for d, _ in DATES], parsing.parse_month_day_year)
    assert got == [e for _, e in DATES]


def test_registration_date_accepts_iso(spark):
    values = ["2021-03-07", "2021-02-30", "0000-01-01", "3/7/21", "21-03-07"]
    got = _eval(spark, values, parsing.parse_registration_date)
    assert got == [dt.date(2021, 3, 7), None, None, dt.date(2021, 3, 7), None]


def test_fallback_time(spark):
    as_of = dt.datetime(2023, 6, 30)
    got = _eval(spark, ["3/7/21", "x", None], lambda c: parsing.parse_entry_date(c, as_of))
    assert got == [dt.datetime(2021, 3, 7), as_of, as_of]


# made-up contact cells for the test
CONTACT_CASES = [
    ("09170000001", "09170000001", None, True, False, None, None),
    ("09170000001/09180000002", "09170000001", "09180000002", True, True, None, None),
    ("09170000001; 123", "09170000001", None, True, False, None, "123"),
    ("123, 09180000002", None, "09180000002", False, True, "123", None),
    ("111111/222222/333333", "111111", "222222", True, True, None, None),
    ("09170000001 / 09180000002", "09170000001 ", " 09180000002", True, True, None, None),
    ("09170000001,09180000002", None, None, False, False, "09170000001,09180000002", None),
    ("09170000001/", "09170000001", None, True, False, None, ""),
    ("N/A", None, None, False, False, "N", "A"),
    ("no phone", "no phone", None, True, False, None, None),
    ("", None, None, False, False, "", None),
    (None, None, None, False, False, None, None),
]


def test_contact_cleaning_and_verdicts(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CONTACT_CASES)], "i int, v string")
    v = contacts.mobile_verdicts("v")
    rows = df.orderBy("i").select(
        contacts.clean_mobile("v"), contacts.clean_mobile_alt("v"), v["mobile_ok"],
        v["mobile_alt_ok"], v["mobile_rejected"], v["mobile_alt_rejected"]).collect()
    assert [tuple(r) for r in rows] == [c[1:] for c in CONTACT_CASES]


def test_split_keeps_empty_parts(spark):
    got = _eval(spark, ["N/A", "09170000001/", "", "a,b", None], contacts.split_contacts)
    assert got == [["N", "A"], ["09170000001", ""], [""], ["a,b"], None]


def test_enye_flag(spark):
    got = _eval(spark, ["Peña", "PEÑA", "Peña", None], contacts.contains_enye)
    assert got == [True, False, False, False]


@pytest.mark.parametrize("name,pattern,matches", [
    ("Fiber 25", "fiber_25", True), ("Fiber 25", "%", True), ("Fiber 25", "Fiber 25 ", False),
    ("Basic 5", "basic%", True), ("50%", "50\\%", True), ("500", "50\\%", False),
    ("ab", "a\\b", True), ("x\\y", "x\\\\y", True), ("Fiber 25", "Fiber 25\\", False),
    ("a\nb", "a%b", True),
])
def test_like_patterns(spark, name, pattern, matches):
    df = spark.createDataFrame([(name, pattern)], "n string, p string")
    usable = patterns.is_usable_pattern("p")
    row = df.select(F.when(usable, patterns.ilike_matches("n", "p")).otherwise(False)).first()
    assert bool(row[0]) is matches


def test_fallback_time_ignores_the_system_zone(spark):
    import os
    import time
    before = os.environ.get("TZ")
    os.environ["TZ"] = "Asia/Manila"
    time.tzset()
    try:
        shown = spark.range(1).select(parsing.wall_clock(dt.datetime(2023, 6, 30)).cast("string")).first()[0]
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()
    assert shown == "2023-06-30 00:00:00"


def test_bill_amounts(spark):
    from recordferry.plans.bills import amount_in_hundredths
    cases = {"1,299.00": 129900, "PHP 999.5": 99950, "-12": -1200, " 7 ": 700, "N/A": None, "12,99": None, "": None, None: None,
             "1299,000": None, "1.234": None, "9" * 19: None, "PHP  5": None, "PHP -1,000": -100000}
    df = spark.createDataFrame([(c,) for c in cases], "a string")
    assert {r.a: r.m for r in df.select("a", amount_in_hundredths(F.col("a")).alias("m")).collect()} == cases


def test_mobiles_with_a_country_code(spark):
    cases = {"+639170000001": True, "+63 917 000 0001": True, "+09170000001": False, "0917-000-0001": False, "09170000001": True}
    df = spark.createDataFrame([(c,) for c in cases], "a string")
    assert {r.a: r.ok for r in df.select("a", validation.is_valid_mobile("a", allow_plus=True).alias("ok")).collect()} == cases
