"""Column expressions for parsing CSV headers, lines and cells, and for inferring cell types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    concat,
    get,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    substring_index,
    transform,
    when,
)

from starwright.functions import ColumnOrName, as_column
from starwright.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from starwright.functions.text import non_empty

# Match a double-quoted cell (inner quotes are escaped by doubling), and a comma followed by a cell.
QUOTED_PATTERN = '"(?:[^"]++|"")*+"'
CELL_PATTERN = rf",({QUOTED_PATTERN}(?=,|\z)|[^,]*+)"

DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Candidate types for schema inference, narrowest first. The fallback type is string.
CELL_TYPES = ("int", "bigint", "double", "date", "timestamp", "boolean")


def header_line(content: ColumnOrName) -> Column:
    """Return a file's first line without the BOM or line ending, or null for an empty file."""
    first_line = substring_index(non_empty(content), "\n", 1)
    return regexp_replace(first_line, r"\A\x{FEFF}|\r\z", "")


def data_lines(content: ColumnOrName) -> Column:
    """Return the non-blank lines after the header as an array. Supports LF and CRLF endings."""
    lines = split(content, r"\r?\n|\r\z")
    return F.filter(lines, lambda line, index: (index > 0) & is_non_blank(line))


def is_non_blank(line: ColumnOrName) -> Column:
    """Check that a line has more than spaces and control characters, as Spark's CSV reader does."""
    return as_column(line).rlike(r"[^\x00-\x20]")


def split_cells(line: ColumnOrName) -> Column:
    """Split a line into an array of unquoted cells, preserving commas in double-quoted cells."""
    line = as_column(line)
    cells = regexp_extract_all(concat(lit(","), line), lit(CELL_PATTERN), 1)
    return when(line.contains('"'), transform(cells, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(cell: Column) -> Column:
    unquoted = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(cell.rlike(rf"\A{QUOTED_PATTERN}\z"), unquoted).otherwise(cell)


def get_cell(cells: ColumnOrName, position: Column) -> Column:
    """Return the cell at a 1-based position, or null if empty, missing or the position is 0."""
    return non_empty(get(cells, position - 1))


def column_name(header_cell: Column) -> Column:
    """Normalize a header cell to a column name by stripping outer whitespace and lowercasing."""
    return lower(regexp_replace(header_cell, r"(?U)\A\s+|\s+\z", ""))


def compatible_type_mask(cell: ColumnOrName) -> Column:
    """Return a bitmask of the ``CELL_TYPES`` compatible with a raw cell, or null for a null cell.

    Aggregate with ``bit_and`` to get the types compatible with every cell in a column.
    """
    cell = as_column(cell)
    integer_mask = (
        when(cell.try_cast("int").isNotNull(), _bits("int", "bigint", "double"))
        .when(cell.try_cast("bigint").isNotNull(), _bits("bigint", "double"))
        .otherwise(_bits("double"))
    )
    datetime_mask = (
        when(substring(cell, 1, 10).try_cast("date").isNull(), 0)
        .when(length(cell) == 10, _bits("date", "timestamp"))
        .otherwise(_bits("timestamp"))
    )
    return (
        when(cell.rlike(INTEGER_PATTERN), integer_mask)
        .when(cell.rlike(DECIMAL_PATTERN), _bits("double"))
        .when(cell.rlike(rf"{DATE_PATTERN}(?:{TIME_PATTERN})?\z"), datetime_mask)
        .when(cell.rlike(r"(?i)\A(?:true|false)\z"), _bits("boolean"))
        .when(cell.isNotNull(), 0)
    )


def lossless_type_mask(cell: ColumnOrName) -> Column:
    """Return ``compatible_type_mask`` restricted to types that preserve every digit of the cell.

    Numeric types drop leading zeros, and doubles have 15 significant digits and a bounded exponent.
    """
    cell = as_column(cell)
    digits = regexp_replace(cell, r"\A[+-]?[0.]*+|[eE].*|\.", "")
    exceeds_precision = (length(cell) > 15) & (length(digits) > 15)
    lossy_mask = (
        when(cell.rlike(r"\A[+-]?0[0-9]"), _bits("int", "bigint", "double"))
        .when(
            exceeds_precision | cell.rlike("[eE][+-]?[0-9]{3}|0{100}"), _bits("double")
        )
        .otherwise(0)
    )
    return compatible_type_mask(cell).bitwiseAND(bitwise_not(lossy_mask))


def _bits(*types: str) -> int:
    return sum(1 << CELL_TYPES.index(name) for name in types)


def infer_narrowest_type(mask: ColumnOrName) -> Column:
    """Return the name of the narrowest type in a ``compatible_type_mask`` bitmask."""
    mask = as_column(mask)
    candidates = [
        when(mask.bitwiseAND(1 << bit) != 0, t) for bit, t in enumerate(CELL_TYPES)
    ]
    return coalesce(*candidates, lit("string"))
