"""Phone number cleaning.

Strict cleaning is what the member API applies to the phone of a new member:
the result has the form 8XXXXXXXXXX or the first reason it fails.  Lenient
cleaning is what the chat bot applies before comparing phones: keep the digits
and turn an 11-digit leading 7 into 8.  Only ASCII digits count as digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from muster.functions.text import utrim


def strict_phone_reason(raw: Column) -> Column:
    """First failing rule of strict cleaning, NULL when the phone is acceptable."""
    s = utrim(raw)
    digits = F.regexp_replace(s, "[^0-9]", "")
    return (
        F.when(s.isNull() | (s == ""), F.lit("EMPTY"))
        .when(s.rlike(r"[^0-9+ ()\-]"), F.lit("INVALID_CHARS"))
        .when(F.length(digits) != 11, F.lit("INVALID_LENGTH"))
        .when(~F.substring(digits, 1, 1).isin("7", "8"), F.lit("INVALID_PREFIX"))
    )


def strict_phone(raw: Column) -> Column:
    """The phone as 8XXXXXXXXXX, NULL when strict cleaning rejects it."""
    digits = F.regexp_replace(utrim(raw), "[^0-9]", "")
    return F.when(
        strict_phone_reason(raw).isNull(), F.concat(F.lit("8"), F.substring(digits, 2, 10))
    )


def lenient_phone(raw: Column) -> Column:
    """Digits only, an 11-digit leading 7 made 8; NULL gives ''."""
    digits = F.regexp_replace(F.coalesce(raw, F.lit("")), "[^0-9]", "")
    return F.when(
        (F.length(digits) == 11) & digits.startswith("7"),
        F.concat(F.lit("8"), F.substring(digits, 2, 10)),
    ).otherwise(digits)
