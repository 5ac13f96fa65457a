"""String cleaning. Trimming removes only outer ASCII spaces, and empty strings are not null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    initcap,
    lit,
    nullif,
    replace,
    substring,
    translate,
    trim,
    upper,
)

from starwright.functions import ColumnOrName, as_column


def trim_columns(*names: str) -> list[Column]:
    """Trim the given columns, preserving their names."""
    return [trim(name).alias(name) for name in names]


def non_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return nullif(as_column(text), lit(""))


def proper_name(text: ColumnOrName) -> Column:
    """Trim and capitalize space-separated words: ``" mary-ANN lee"`` gives ``"Mary-ann Lee"``."""
    return initcap(trim(text))


def upper_code(text: ColumnOrName) -> Column:
    """Trim and uppercase a short code."""
    return upper(trim(text))


def initial(text: ColumnOrName) -> Column:
    """Return the first character after trimming, in uppercase: ``" female"`` gives ``"F"``."""
    return upper(substring(trim(text), 1, 1))


def without_spaces(text: ColumnOrName) -> Column:
    """Remove all ASCII spaces from a string."""
    return replace(as_column(text), lit(" "), lit(""))


def category_code(product_code: ColumnOrName) -> Column:
    """Extract the category ID from a product code's prefix: ``"KT-PN-M001"`` gives ``"KT_PN"``."""
    return translate(substring(product_code, 1, 5), "-", "_")
