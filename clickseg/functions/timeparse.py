"""Parsing the tracker's event time and deriving calendar parts from it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The tracker writes event times as text such as "2025-03-01 00:00:18 UTC".
EVENT_TIME_REGEX = r"\A\d{4}-\d{2}-\d{2} (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d UTC\z"

# Parts of the day by hour: [6,12) morning, [12,18) afternoon, [18,24)
# evening; every other hour, and a missing one, is night.
PERIODS = ("morning", "afternoon", "evening", "night")


def _field(text: Column, start: int) -> Column:
    return F.substring(text, start, 2).cast("int")


def parse_event_time(text: Column) -> Column:
    """TIMESTAMP from the tracker's text, NULL for missing or junk text.

    The shape is checked first and the seconds are counted in UTC, so the
    result does not depend on the session time zone, and impossible times
    such as Feb 30, hour 25 or second 60 come back NULL instead of raising.
    Counting takes about half the time of building a timestamp from its fields.
    """
    day = F.unix_date(F.substring(text, 1, 10).try_cast("date")).cast("long")
    seconds = day * 86_400 + _field(text, 12) * 3600 + _field(text, 15) * 60 + _field(text, 18)
    return F.when(text.rlike(EVENT_TIME_REGEX), F.timestamp_seconds(seconds))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Hour 0-23 of a timestamp in UTC, whatever the session time zone."""
    return F.pmod(F.floor(F.unix_seconds(ts) / 3600), F.lit(24)).cast("int")


def weekday_sunday0(ts: Column) -> Column:
    """UTC weekday with Sunday = 0 through Saturday = 6."""
    return F.dayofweek(utc_date(ts)) - 1


def weekday_monday0(ts: Column) -> Column:
    """UTC weekday with Monday = 0 through Sunday = 6."""
    return F.weekday(utc_date(ts))


def time_period(hour: Column) -> Column:
    """Part of the day for an hour of 0-23; NULL hours are night."""
    return (F.when((hour >= 6) & (hour < 12), "morning")
            .when((hour >= 12) & (hour < 18), "afternoon")
            .when((hour >= 18) & (hour < 24), "evening")
            .otherwise("night"))
