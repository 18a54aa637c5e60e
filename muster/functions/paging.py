"""Listing parameters: page, page size, offset, phase filter and sort order.

Page and size come as text; anything that is not a base-10 32-bit integer of
at least 1 falls back to the default, and the page size is capped at 100.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from muster.functions.text import utrim

DEFAULT_LIMIT = 20
MAX_LIMIT = 100
FILTERS = ("all", "past", "ongoing", "upcoming")
SORTS = ("name", "role", "rating")


def positive_int_or(text: Column, default: int) -> Column:
    value = F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("int"))
    return F.when(value >= 1, value).otherwise(F.lit(default))


def page_number(text: Column) -> Column:
    return positive_int_or(text, 1)


def page_limit(text: Column) -> Column:
    return F.least(positive_int_or(text, DEFAULT_LIMIT), F.lit(MAX_LIMIT))


def page_offset(page: Column, limit: Column) -> Column:
    return (page.cast("bigint") - 1) * limit


def phase_name(text: Column) -> Column:
    """Trimmed, lower-cased filter; '' or NULL reads as 'all'."""
    f = F.lower(utrim(text))
    return F.when(f.isNull() | (f == ""), F.lit("all")).otherwise(f)


def sort_name(text: Column) -> Column:
    return (
        F.when(text.isNull() | (text == ""), F.lit("name"))
        .when(text.isin(*SORTS), text)
        .otherwise(F.lit("id"))
    )
