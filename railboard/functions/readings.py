"""Column expressions over raw turnstile readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format of the reading date in the feed, e.g. 12/31/2025.
DATE_PATTERN = "MM/dd/yyyy"
# Width of a time slot in hours: a day has six 4-hour slots, 0 to 5.
SLOT_HOURS = 4
# Slot deltas are folded into [0, 40000) to tame counter resets and garbage.
FOLD_MODULUS = 40000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(date: Column | str) -> Column:
    """Calendar date of a ``MM/dd/yyyy`` text, NULL when it does not parse."""
    return F.try_to_date(_col(date), DATE_PATTERN)


def parse_hour(time: Column | str) -> Column:
    """Hour 0-23 written before the first colon of a time, leading zero optional.

    NULL when that text is not one or two digits naming an hour of the day.
    """
    text = F.substring_index(_col(time), ":", 1)
    hour = text.try_cast("int")
    return F.when(text.rlike(r"^[0-9]{1,2}\z") & (hour <= 23), hour)


def seconds_of_day(time: Column | str) -> Column:
    """Seconds since midnight of an ``H:mm:ss`` time; minutes and seconds default to 0."""
    parts = F.split(_col(time), ":")
    hour = parse_hour(time)
    minute = F.coalesce(F.get(parts, 1).try_cast("int"), F.lit(0))
    second = F.coalesce(F.get(parts, 2).try_cast("int"), F.lit(0))
    return hour * 3600 + minute * 60 + second


def slot_of_hour(hour: Column | str, slot_hours: int = SLOT_HOURS) -> Column:
    """Slot of the day: the hour divided by the slot width, truncated."""
    return F.floor(_col(hour) / F.lit(slot_hours)).cast("int")


def slot_start(date: Column | str, slot: Column | str, slot_hours: int = SLOT_HOURS) -> Column:
    """Start of a slot as a timestamp: the date plus ``slot * slot_hours`` hours, read as UTC."""
    day = F.to_timestamp(F.concat(F.date_format(_col(date), "yyyy-MM-dd"), F.lit(" 00:00:00Z")),
                         "yyyy-MM-dd HH:mm:ssX")
    return F.timestamp_add("HOUR", _col(slot) * F.lit(slot_hours), day)


def line_codes(line_names: Column | str) -> Column:
    """The distinct lines of a ``line_names`` text, one character (code point) each.

    A regular-expression match of any single character takes whole code
    points, where splitting on the empty pattern would cut characters outside
    the Basic Multilingual Plane in two.
    """
    return F.array_distinct(F.regexp_extract_all(_col(line_names), F.lit("(?s)."), 0))


def fold_delta(delta: Column | str, modulus: int | None = FOLD_MODULUS) -> Column:
    """Absolute value of a counter delta modulo ``modulus``; signed when ``modulus`` is None."""
    d = _col(delta)
    return d if modulus is None else F.abs(d) % F.lit(modulus)


def rejection_reason(
    station: Column | str = "station",
    line_names: Column | str = "line_names",
    date: Column | str = "date",
    time: Column | str = "time",
    entries: Column | str = "entries",
    exits: Column | str = "exits",
) -> Column:
    """First reason a raw reading cannot be counted, NULL when it counts.

    In order: ``missing_field`` (a needed column is NULL), ``empty_line_names``,
    ``bad_date`` (not ``MM/dd/yyyy``) and ``bad_time`` (no valid hour).
    """
    needed = [_col(c) for c in (station, line_names, date, time, entries, exits)]
    any_null = needed[0].isNull()
    for c in needed[1:]:
        any_null = any_null | c.isNull()
    return (
        F.when(any_null, F.lit("missing_field"))
        .when(_col(line_names) == "", F.lit("empty_line_names"))
        .when(parse_date(date).isNull(), F.lit("bad_date"))
        .when(parse_hour(time).isNull(), F.lit("bad_time"))
    )
