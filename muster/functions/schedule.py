"""Event schedule rules: parsing request dates and times, and event phases.

Times of day are microseconds since midnight.  The clock is an argument: an
instant ``as_of`` and a zone ``tz`` give the local date ``d`` and time ``t``
that every phase predicate compares against.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from muster import DEFAULT_AS_OF, DEFAULT_TZ

MICROS_PER_SECOND = 1_000_000
END_OF_DAY = (23 * 3600 + 59 * 60 + 59) * MICROS_PER_SECOND  # 23:59:59


def parse_instant(as_of: str | dt.datetime) -> dt.datetime:
    if isinstance(as_of, dt.datetime):
        return as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc)
    text = as_of.strip().replace("Z", "+00:00")
    value = dt.datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


class Clock:
    """Local date and time of day of an instant in a zone."""

    def __init__(self, as_of: str | dt.datetime = DEFAULT_AS_OF, tz: str = DEFAULT_TZ):
        self.instant = parse_instant(as_of)
        local = self.instant.astimezone(ZoneInfo(tz))
        self.date = local.date()
        self.time = (
            (local.hour * 3600 + local.minute * 60 + local.second) * MICROS_PER_SECOND
            + local.microsecond
        )

    def d(self) -> Column:
        return F.lit(self.date)

    def t(self) -> Column:
        return F.lit(self.time)


def _start(start_time: Column) -> Column:
    return F.coalesce(start_time, F.lit(0))


def _end(end_time: Column) -> Column:
    return F.coalesce(end_time, F.lit(END_OF_DAY))


# Each predicate carries a redundant literal bound on event_date so that the
# scan can skip files and row groups: an OR over coalesce() pushes nothing.
def is_past(clock: Clock, date: Column, start: Column, end: Column) -> Column:
    return (date <= clock.d()) & (
        (date < clock.d()) | ((date == clock.d()) & (_end(end) < clock.t()))
    )


def is_ongoing(clock: Clock, date: Column, start: Column, end: Column) -> Column:
    return (date == clock.d()) & (_start(start) <= clock.t()) & (_end(end) >= clock.t())


def is_upcoming(clock: Clock, date: Column, start: Column, end: Column) -> Column:
    return (date >= clock.d()) & (
        (date > clock.d()) | ((date == clock.d()) & (_start(start) > clock.t()))
    )


def is_open(clock: Clock, date: Column, start: Column, end: Column) -> Column:
    """Registration is possible until, but not at, the event's end."""
    return (date >= clock.d()) & (
        (date > clock.d()) | ((date == clock.d()) & (_end(end) > clock.t()))
    )


PHASES = {"past": is_past, "ongoing": is_ongoing, "upcoming": is_upcoming}


def phase_filter(clock: Clock, name: str, date: Column, start: Column, end: Column) -> Column:
    if name == "all":
        return F.lit(True)
    return PHASES[name](clock, date, start, end)


def parse_date_text(text: Column) -> Column:
    """``dd.MM.yyyy`` with two-digit day and month and a real calendar date, else NULL."""
    return F.when(
        text.rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}\z"), F.try_to_date(text, "dd.MM.yyyy")
    )


def parse_time_text(text: Column) -> Column:
    """``H:mm`` (hour 0-23, minute 00-59) as microseconds; '' is midnight; else NULL."""
    m = r"^([0-9]{1,2}):([0-9]{2})\z"
    hour = F.regexp_extract(text, m, 1).cast("int")
    minute = F.regexp_extract(text, m, 2).cast("int")
    return (
        F.when(text == "", F.lit(0).cast("bigint"))
        .when(
            text.rlike(m) & (hour <= 23) & (minute <= 59),
            (hour.cast("bigint") * 3600 + minute * 60) * MICROS_PER_SECOND,
        )
    )


def time_text(micros: Column) -> Column:
    """Time of day as 'HH:mm'; NULL gives ''."""
    seconds = F.floor(micros / MICROS_PER_SECOND)
    text = F.format_string(
        "%02d:%02d", (seconds / 3600).cast("int"), ((seconds % 3600) / 60).cast("int")
    )
    return F.when(micros.isNotNull(), text).otherwise(F.lit(""))
