"""Cleanse, validate and bucket dates."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, date_sub, dayofmonth, lit, month, when

from smeltery.functions.convert import parse_compact_date_number

# Business constants: the days from order to shipment, the earliest plausible birthdate, the
# plausible yyyyMMdd range, and the sentinel values that source systems use for missing dates.
DAYS_TO_SHIP = 7
MIN_BIRTHDATE = date(1924, 1, 1)
COMPACT_DATE_RANGE = (19000101, 20500101)
DEFAULT_DATE = date(1900, 1, 1)
SENTINEL_DATES = (
    date(1899, 12, 30),
    DEFAULT_DATE,
    date(1970, 1, 1),
    date(9999, 12, 31),
)


def derive_order_date(ship_date: Column, days: int = DAYS_TO_SHIP) -> Column:
    """Derive the order date from the ship date, because source order dates are unreliable."""
    return date_sub(ship_date, days)


def null_future_date(day: Column, today: date) -> Column:
    """Replace dates after ``today`` with null."""
    return when(day <= today, day)


def nullify_sentinel_date(day: Column, sentinels: Iterable[date]) -> Column:
    """Replace sentinel dates with null."""
    return when(~day.isin(*sentinels), day)


def is_after(first: Column, second: Column) -> Column:
    """Return whether ``first`` is strictly after ``second``, or false if either is null."""
    return coalesce(first > second, lit(False))


def is_bad_compact_date(
    text: Column, bounds: tuple[int, int] = COMPACT_DATE_RANGE
) -> Column:
    """Return true for non-null values that are not eight-digit numbers within ``bounds``."""
    return text.isNotNull() & ~coalesce(
        parse_compact_date_number(text).between(*bounds), lit(False)
    )


def age_on(birthdate: Column, today: date) -> Column:
    """Return the age in completed years as of ``today``."""
    birth_month_day = month(birthdate) * 100 + dayofmonth(birthdate)
    is_before_birthday = (birth_month_day > today.month * 100 + today.day).cast("int")
    return today.year - F.year(birthdate) - is_before_birthday


def month_index(day: Column) -> Column:
    """Return a sequential month number for computing differences in calendar months."""
    return F.year(day) * 12 + month(day)


def storage_month(day: Column) -> Column:
    """Return the yyyyMM partition value for a date.

    Null and out-of-range dates go to partition 0, so bad data cannot create thousands of
    partition directories.
    """
    year = F.year(day)
    return when(year.between(1990, 2050), year * 100 + month(day)).otherwise(0)
