"""Column expressions for cleaning and casting raw values.

All expressions use built-in Spark functions. Unparseable values become null instead of raising an
error, whether or not ANSI mode is enabled.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return a ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Requires at least one condition."""
    return reduce(or_, conditions)
