"""Strict string parsing that returns null for invalid input instead of raising.

Spark's casts are too lenient for validation: they accept tabs, ``2024-1-5`` and dates with
trailing characters. Values are therefore validated with a regex, and the cast only converts them.
"""

from pyspark.sql import Column
from pyspark.sql.functions import make_date, when
from pyspark.sql.types import DataType, DateType, IntegralType, StringType

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_ISO_DATE_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"
_EIGHT_DIGITS_PATTERN = r"\A *[0-9]{8} *\z"

# MMdd values valid in any year: days 1-28, days 29-30 outside February, day 31 in 31-day months.
_MONTH_DAY_PATTERN = (
    r"(0[1-9]|1[0-2])(0[1-9]|1\d|2[0-8])|(0[13-9]|1[0-2])(29|30)|(0[13578]|1[02])31"
)
_MULTIPLE_OF_4_PATTERN = "(0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR_PATTERN = rf"\d\d{_MULTIPLE_OF_4_PATTERN}|{_MULTIPLE_OF_4_PATTERN}00"
_COMPACT_DATE_PATTERN = (
    rf"\A *((?!0000)\d\d\d\d({_MONTH_DAY_PATTERN})|({_LEAP_YEAR_PATTERN})0229) *\z"
)


def safe_cast(text: Column, target: DataType) -> Column:
    """Parse an integer or yyyy-MM-dd date, allowing space padding. No-op for string targets."""
    if isinstance(target, StringType):
        return text
    if isinstance(target, IntegralType):
        return when(text.rlike(_INTEGER_PATTERN), text.try_cast(target))
    if isinstance(target, DateType):
        return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast(target))
    raise TypeError(f"No rule converts text to {target.simpleString()}")


def parse_compact_date_number(text: Column) -> Column:
    """Parse eight digits as an integer, allowing space padding. Does not validate the date."""
    return when(text.rlike(_EIGHT_DIGITS_PATTERN), text.try_cast("int"))


def parse_compact_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyyMMdd format, allowing space padding.

    Arithmetic is several times faster than format-based parsing and does not depend on the
    session time zone.
    """
    number = text.try_cast("int")
    year = (number / 10000).cast("int")
    month = (number / 100).cast("int") % 100
    day = number % 100
    return when(text.rlike(_COMPACT_DATE_PATTERN), make_date(year, month, day))
