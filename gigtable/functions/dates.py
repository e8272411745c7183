"""Dates, times and durations. No result depends on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME_SHAPE = r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"


def date_part(c: Column) -> Column:
    """The text before the first 'T' (all of it without a 'T') as a calendar date, else NULL."""
    head = F.get(F.split(c, "T", 2), 0)
    return F.when(head.rlike(_DATE_SHAPE), F.try_to_date(head, "yyyy-MM-dd"))


def time_part(c: Column) -> Column:
    """The text after the first 'T' as 'HH:mm' when it is a valid 24-hour time, else NULL."""
    tail = F.get(F.split(c, "T", 2), 1)
    return F.when(tail.rlike(_TIME_SHAPE), tail)


def minute_of_day(hhmm: Column) -> Column:
    return F.substring(hhmm, 1, 2).cast("int") * 60 + F.substring(hhmm, 4, 2).cast("int")


def wall_minutes(d: Column, hhmm: Column) -> Column:
    """Minutes since 1970-01-01 00:00 on the wall clock (NULL if a part is NULL)."""
    return F.date_diff(d, F.lit("1970-01-01").cast("date")).cast("long") * 1440 + minute_of_day(hhmm)


def wall_date(minutes: Column) -> Column:
    """The date of ``wall_minutes``."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(minutes / 1440).cast("int"))


def wall_time(minutes: Column) -> Column:
    """The 'HH:mm' time of ``wall_minutes``."""
    of_day = F.pmod(minutes, F.lit(1440))
    return F.format_string("%02d:%02d", F.floor(of_day / 60), of_day % 60)


def duration_minutes(start_d: Column, start_t: Column, end_d: Column, end_t: Column, tz: str | None = None) -> Column:
    """End minus start in minutes as a double; negative when the end is earlier.

    Without ``tz`` the minutes are counted on the wall clock. With it, both are local times of that
    zone and the minutes are those that really pass, clock changes included: a local time that
    occurs twice means its first occurrence, and a skipped one is moved later by the gap.
    """
    start, end = wall_minutes(start_d, start_t), wall_minutes(end_d, end_t)
    if tz is None:
        return (end - start).cast("double")

    def instant(wall: Column) -> Column:
        return F.unix_seconds(F.to_utc_timestamp(F.timestamp_seconds(wall * 60), tz))
    return (instant(end) - instant(start)) / 60


def edition_year(d: Column) -> Column:
    return F.year(d)
