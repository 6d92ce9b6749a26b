"""Date and time expressions. Timestamps are timezone-naive and never converted between zones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_QUOTE_DATE_PATTERN = r"\A(\d\d?)/(\d\d?)/(\d\d)\z"


def parse_event_time(text: Column) -> Column:
    """Parse a timestamp strictly as ``yyyy-MM-dd HH:mm:ss``, returning null if invalid."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def time_text(time: Column) -> Column:
    """Format ``time`` for ``parse_event_time``, avoiding ``date_format``'s time zone conversion."""
    return F.substring_index(time.cast("string"), ".", 1)


def parse_event_date(text: Column) -> Column:
    """Parse ``text`` with ``parse_event_time`` and return the date part."""
    return parse_event_time(text).cast("date")


def parse_quote_date(text: Column, century: int = 20) -> Column:
    """Parse a date strictly as ``M/d/yy``, returning null if invalid."""
    iso_text = F.regexp_replace(text, _QUOTE_DATE_PATTERN, f"{century}$3-$1-$2")
    return F.when(text.rlike(_QUOTE_DATE_PATTERN), iso_text.try_cast("date"))


def weekday_name(time: Column) -> Column:
    """Return the abbreviated weekday name, ``Mon`` to ``Sun``."""
    return F.dayname(time.cast("date"))


def weekday_number(name: Column) -> Column:
    """Return 1 for ``Mon`` through 7 for ``Sun``, or null for any other value."""
    return F.nullif(F.array_position(F.lit(list(WEEKDAYS)), name), F.lit(0)).cast("int")


def truncate_to_hour(time: Column) -> Column:
    """Truncate ``time`` to the hour, avoiding ``date_trunc``'s session time zone conversion."""
    date_parts = (F.year(time), F.month(time), F.day(time))
    return F.make_timestamp_ntz(*date_parts, F.hour(time), F.lit(0), F.lit(0))


def year_month(date: Column) -> Column:
    """Return the year and month as a ``yyyyMM`` integer, such as 202408."""
    return F.year(date) * 100 + F.month(date)


def daypart(hour: Column) -> Column:
    """Bucket an hour into night (0-6), morning (7-12), afternoon (13-18) or evening (19-23)."""
    return (
        F.when(hour <= 6, "night")
        .when(hour <= 12, "morning")
        .when(hour <= 18, "afternoon")
        .when(hour <= 23, "evening")
    )
