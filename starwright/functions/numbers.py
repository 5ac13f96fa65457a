"""Column expressions for parsing numbers and booleans from strings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, coalesce, lit, regexp_extract, when

from starwright.functions import ColumnOrName, as_column
from starwright.functions.text import non_empty

# Strict integer and decimal formats. Spark's casts also accept "NaN", "1d" and padded strings.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def trailing_number(text: ColumnOrName) -> Column:
    """Extract the trailing digits as a ``bigint``, or null if there are none or on overflow."""
    digits = regexp_extract(text, r"(?<![0-9])[0-9]++\z", 0)
    return non_empty(digits).try_cast("bigint")


def parse_strict_number(text: ColumnOrName, data_type: str) -> Column:
    """Parse as ``int``, ``bigint`` or ``double``, returning null unless strictly valid."""
    text = as_column(text)
    pattern = DECIMAL_PATTERN if data_type == "double" else INTEGER_PATTERN
    return when(text.rlike(pattern), text.try_cast(data_type))


def parse_finite_double(text: ColumnOrName) -> Column:
    """Parse as a double, ignoring padding. Return null unless it is a finite decimal number."""
    number = parse_strict_number(btrim(text, lit(" \t")), "double")
    return when(F.abs(number) < math.inf, number)


def parse_integer(text: ColumnOrName, data_type: str) -> Column:
    """Parse as ``int`` or ``bigint``, ignoring padding and truncating any fractional part."""
    text = as_column(text)
    decimal_fallback = text.try_cast("decimal(38,18)").try_cast(data_type)
    return coalesce(text.try_cast(data_type), decimal_fallback)


def truth_value(text: ColumnOrName) -> Column:
    """Parse true/t/yes/y/1 as true, false/f/no/n/0 as false, and anything else as null."""
    return as_column(text).try_cast("boolean")


def total(column: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(column), lit(0))
