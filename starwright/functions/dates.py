"""Parsers for the source systems' two date formats, and date arithmetic helpers."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofmonth,
    last_day,
    lit,
    make_date,
    timestamp_add,
    timestamp_seconds,
    trunc,
    unix_micros,
    when,
)

from starwright.functions import ColumnOrName, as_column

# yyyy, yyyy-M or yyyy-M-d; a time may follow a full date after a space or a T.
TEXT_DATE_PATTERN = (
    r"(?s)\A\s*(?!0000)[0-9]{4}(?:-[0-9]{1,2}(?:-[0-9]{1,2}(?:[ T].*)?)?)?\s*\z"
)

_EPOCH = datetime(1970, 1, 1)


def number_date(number: ColumnOrName) -> Column:
    """Parse a yyyyMMdd integer as a date, returning null unless it is a valid eight-digit date.

    Extracts the date parts arithmetically to avoid the cost of a string formatter for every value
    and an exception for every invalid one.
    """
    number = as_column(number)
    year = (number / 10000).cast("int")
    month = (number / 100).cast("int") % 100
    day = number % 100
    days_in_month = dayofmonth(last_day(make_date(year, month, lit(1))))
    is_valid_month = (
        number.between(10000101, 99991231) & month.between(1, 12) & (day >= 1)
    )
    is_valid_day = (day <= 28) | (day <= days_in_month)
    return when(is_valid_month, when(is_valid_day, make_date(year, month, day)))


def to_date_key(value: date) -> int:
    """Convert a date to a yyyyMMdd integer. Keys sort like dates, so range filters push down."""
    return value.year * 10000 + value.month * 100 + value.day


def text_date(text: ColumnOrName) -> Column:
    """Parse an ISO date string, returning null if invalid. A missing month or day defaults to 1."""
    text = as_column(text)
    return when(text.rlike(TEXT_DATE_PATTERN), text.try_cast("date"))


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_index(date_col: ColumnOrName) -> Column:
    """Return the number of months since year 0, for computing calendar month differences."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal, independent of the session time zone."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def to_utc_ntz(ts: ColumnOrName) -> Column:
    """Convert a timestamp to ``timestamp_ntz`` in UTC, independent of the session time zone."""
    return timestamp_add("MICROSECOND", unix_micros(ts), timestamp_ntz_literal(_EPOCH))


def from_utc_ntz(ts: ColumnOrName) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a timezone-aware timestamp. Inverse of ``to_utc_ntz``."""
    return timestamp_seconds(
        (as_column(ts) - timestamp_ntz_literal(_EPOCH)).cast("decimal(18,6)")
    )
