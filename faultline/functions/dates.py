"""Strict parsing and classification of complaint-day text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A day written as 4-digit year, 1-2 digit month and 1-2 digit day.
YMD_LOOSE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
YMD_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
YMD_SLASHED = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z"
YMD_WITH_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(c) -> Column:
    """Text to DATE when the whole string is ``yyyy-M-d`` naming a real day.

    Anything else, including a time of day, slashes or an impossible day
    such as ``2023-02-30``, gives NULL instead of an error.
    """
    col = _col(c)
    return F.when(col.rlike(YMD_LOOSE) & ~col.startswith("0000"), F.try_to_date(col, "yyyy-M-d"))


def day_start(c) -> Column:
    """Start (UTC midnight) of the parsed day as a timestamp."""
    return F.to_timestamp(parse_day(c))


def date_format_class(c) -> Column:
    """Classify day text: null, empty, iso, unpadded, slashed, with_time,
    impossible (a known digit shape that names no real day) or other."""
    col = _col(c)
    year_ok = ~col.startswith("0000")
    iso_day = F.when(year_ok, F.try_to_date(col, "yyyy-MM-dd"))
    loose_day = F.when(year_ok, F.try_to_date(col, "yyyy-M-d"))
    slash_day = F.when(year_ok, F.try_to_date(col, "yyyy/MM/dd"))
    time_day = F.when(year_ok, F.try_to_date(F.substring(col, 1, 10), "yyyy-MM-dd"))
    time_ok = F.try_to_timestamp(col, F.lit("yyyy-MM-dd HH:mm:ss"))
    return (F.when(col.isNull(), "null")
            .when(col == "", "empty")
            .when(col.rlike(YMD_ISO) & iso_day.isNotNull(), "iso")
            .when(col.rlike(YMD_LOOSE) & ~col.rlike(YMD_ISO) & loose_day.isNotNull(), "unpadded")
            .when(col.rlike(YMD_SLASHED) & slash_day.isNotNull(), "slashed")
            .when(col.rlike(YMD_WITH_TIME) & time_day.isNotNull() & time_ok.isNotNull(), "with_time")
            .when(col.rlike(YMD_LOOSE) | col.rlike(YMD_SLASHED) | col.rlike(YMD_WITH_TIME), "impossible")
            .otherwise("other"))


def whole_days_between(start, end) -> Column:
    """Whole days from ``start`` to ``end`` (timestamps), rounded down."""
    seconds = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.floor(seconds / F.lit(86_400_000_000)).cast("bigint")
