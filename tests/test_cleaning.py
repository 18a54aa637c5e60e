"""Cleaning rules, with a case for each rule and each of its boundaries.

The phone numbers and handles are made up for the test.
"""

from pyspark.sql import functions as F

from muster.functions.handles import bot_handle, handle_reason, strip_one_at
from muster.functions.paging import page_limit, page_number, page_offset, phase_name, sort_name
from muster.functions.phones import lenient_phone, strict_phone, strict_phone_reason
from muster.functions.schedule import parse_date_text, parse_time_text
from muster.functions.text import utrim


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_strict_phones(spark):
    cases = {
        # Accepted: either prefix, any allowed sign anywhere, white space of any kind around.
        "70000000001": ("80000000001", None),
        "80000000002": ("80000000002", None),
        ")(-+ 7000 0000 003": ("80000000003", None),
        "\u00a080000000004\n": ("80000000004", None),
        # One character class, one digit fewer and one more, and the neighbours of both prefixes.
        None: (None, "EMPTY"),
        "\t\u2003": (None, "EMPTY"),
        "8000000000x5": (None, "INVALID_CHARS"),
        "800000\t00005": (None, "INVALID_CHARS"),
        "\uff170000000005": (None, "INVALID_CHARS"),
        "+": (None, "INVALID_LENGTH"),
        "7000000000": (None, "INVALID_LENGTH"),
        "700000000000": (None, "INVALID_LENGTH"),
        "60000000006": (None, "INVALID_PREFIX"),
        "90000000006": (None, "INVALID_PREFIX"),
    }
    phones = one_col(spark, list(cases), strict_phone)
    reasons = one_col(spark, list(cases), strict_phone_reason)
    assert list(zip(phones, reasons)) == list(cases.values())


def test_lenient_phones(spark):
    values = ["8.999.123.45.67", "9991234567", None, "+7 999 123-45-67", "８9991234567"]
    assert one_col(spark, values, lenient_phone) == ["89991234567", "9991234567", "", "89991234567", "9991234567"]


def test_handle_rules(spark):
    cases = {
        # Lengths count bytes after one leading "@": 5 and 32 pass.
        "@abcd": "TOO_SHORT", "abcde": None, "@" + "Z9_" * 10 + "zz": None, "Z9_" * 11: "TOO_LONG",
        "\u0436\u0436": "TOO_SHORT", "\u0436\u0436\u0436": "INVALID_CHARS", "\u0436" * 17: "TOO_LONG",
        # The first character is judged before the others.
        "0bcde": "BAD_FIRST_CHAR", "@_bcd.": "BAD_FIRST_CHAR", "b____": None,
        "abcd.": "INVALID_CHARS", "@@abcd": "INVALID_CHARS", " abcd": "INVALID_CHARS", "abcde\n": "INVALID_CHARS",
    }
    got = one_col(spark, list(cases), lambda c: handle_reason(strip_one_at(c)))
    assert got == list(cases.values())


def test_bot_handles(spark):
    values = ["@@name", " @name", "@ name ", None, "Name"]
    assert one_col(spark, values, bot_handle) == ["name", "@name", "name", "", "Name"]


def test_unicode_trim(spark):
    assert one_col(spark, ["  a b\t\n", "　x"], utrim) == ["a b", "x"]


def test_schedule_parsing(spark):
    import datetime as dt

    dates = one_col(spark, ["21.02.2007", "1.2.2007", "31.02.2007", "21-02-2007", None], parse_date_text)
    assert dates == [dt.date(2007, 2, 21), None, None, None, None]
    times = one_col(spark, ["9:05", "24:00", "", None, "10.30", "23:59", "07:60"], parse_time_text)
    assert times == [32_700_000_000, None, 0, None, None, 86_340_000_000, None]


def test_paging(spark):
    df = spark.createDataFrame([("0", "500"), ("3", "abc"), (None, None), ("-2", "+5"), ("99999999999", "20")], "p string, l string")
    page, limit = page_number(F.col("p")), page_limit(F.col("l"))
    rows = df.select(page, limit, page_offset(page, limit)).collect()
    assert [tuple(r) for r in rows] == [(1, 100, 0), (3, 20, 40), (1, 20, 0), (1, 5, 0), (1, 20, 0)]


def test_filters_and_sorts(spark):
    assert one_col(spark, [" Upcoming ", "", None, "soon"], phase_name) == ["upcoming", "all", "all", "soon"]
    assert one_col(spark, ["", None, "rating", "Name", "x"], sort_name) == ["name", "name", "rating", "id", "id"]
