"""Calendar labels and UTC conversions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemill.functions.numeric import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
MILLIS_PER_DAY = MICROS_PER_DAY // 1000

# `week_label` for SQL, whose own date formats have no weeks.
WEEK_LABEL_FUNCTION = """
    CREATE OR REPLACE TEMPORARY FUNCTION week_label(day DATE) RETURNS STRING
    RETURN format_string('%04d-W%02d', year(day), (dayofyear(day) + 6 - weekday(day)) div 7)
"""


def month_label(day: ColumnOrName) -> Column:
    """Text like `2025-01`."""
    return F.substring_index(as_column(day).cast("string"), "-", 2)


def week_label(day: ColumnOrName) -> Column:
    """Text like `2025-W06`. Weeks start on Monday, and days before a year's first Monday are week 00.

    These are not ISO weeks: a week that spans New Year is split between the two years.
    """
    week = F.floor((F.dayofyear(day) + 6 - F.weekday(day)) / 7)
    return F.concat(_zero_pad(F.year(day), 4), F.lit("-W"), _zero_pad(week, 2))


def week_start(day: ColumnOrName) -> Column:
    """The first day with the same `week_label`: a Monday, or New Year's Day."""
    return F.greatest(F.trunc(day, "week"), F.trunc(day, "year"))


def epoch_millis_to_date(millis: ColumnOrName) -> Column:
    """The UTC date of an instant given in milliseconds since 1970."""
    return F.date_from_unix_date(
        F.floor(as_column(millis) / MILLIS_PER_DAY).cast("int")
    )


def periods_since_epoch(instant: ColumnOrName, period_micros: int) -> Column:
    """The number of whole periods from the start of 1970 UTC to `instant`."""
    micros = F.unix_micros(instant)
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(period_micros)), F.lit(period_micros)
    )


def utc_date(instant: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        periods_since_epoch(instant, MICROS_PER_DAY).cast("int")
    )


def utc_hour(instant: ColumnOrName) -> Column:
    """The start of the UTC clock hour that holds `instant`."""
    return F.timestamp_micros(
        periods_since_epoch(instant, MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def format_utc_iso(instant: ColumnOrName) -> Column:
    """Text like `2025-01-31T08:05:09.000120`, in UTC and always with six fraction digits."""
    return F.format_string(
        "%sT%02d:%02d:%02d.%06d",
        utc_date(instant).cast("string"),
        F.pmod(periods_since_epoch(instant, MICROS_PER_HOUR), F.lit(24)),
        F.pmod(periods_since_epoch(instant, MICROS_PER_MINUTE), F.lit(60)),
        F.pmod(periods_since_epoch(instant, MICROS_PER_SECOND), F.lit(60)),
        F.pmod(F.unix_micros(instant), F.lit(MICROS_PER_SECOND)),
    )


def _zero_pad(number: Column, width: int) -> Column:
    return F.lpad(number.cast("string"), width, "0")
