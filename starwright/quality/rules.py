"""Data quality rule types. A rule is declared once and can list, count or flag its violations."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    inline,
    least,
    lit,
    trim,
    when,
)

from starwright.functions import any_of
from starwright.operators.frames import named_struct
from starwright.operators.joins import flag_missing_keys
from starwright.sources.tables import Tables


class Rule(ABC):
    """A constraint that a table must satisfy."""

    @abstractmethod
    def violations(self, df: DataFrame, tables: Tables) -> DataFrame:
        """Return one row per violation in ``df``. ``tables`` provides any referenced tables."""

    def narrowed(self, df: DataFrame) -> DataFrame:
        """Select only the columns needed to count violations, where Spark can't prune the rest."""
        return df


class Finding(NamedTuple):
    """A row-level violation condition and its detail fields. A null condition counts as a pass."""

    broken: Column
    details: Mapping[str, Column | str]


class RowRule(Rule):
    """A rule evaluated independently on each row, so multiple rules can share one scan."""

    @abstractmethod
    def findings(self) -> list[Finding]:
        """Return the rule's violation conditions, which all have the same detail fields."""

    def broken(self) -> Column:
        """Return a non-null boolean column that is true if the row violates the rule."""
        return coalesce(any_of(f.broken for f in self.findings()), lit(False))

    def times_broken(self) -> Column:
        """Return an aggregate expression that counts the rows ``violations`` would list."""
        return sum(count_if(finding.broken) for finding in self.findings())

    def violations(self, df: DataFrame, tables: Tables) -> DataFrame:
        finding_structs = array(
            *(named_struct(_broken=f.broken, **f.details) for f in self.findings())
        )
        # Valid rows generate no output. A filter would also work, but Spark would push it below
        # the date parsing and then re-parse each date for every comparison.
        exploded = df.select("*", inline(when(self.broken(), finding_structs)))
        return exploded.filter("_broken").drop("_broken")


@dataclass(frozen=True)
class Trimmed(RowRule):
    """Strings must not have leading or trailing ASCII spaces."""

    columns: Sequence[str]

    def findings(self) -> list[Finding]:
        return [
            Finding(
                col(name) != trim(name), {"column_name": name, "cell_value": col(name)}
            )
            for name in self.columns
        ]


@dataclass(frozen=True)
class NumberWithin(RowRule):
    """A number must be non-null and within inclusive bounds."""

    column: str
    lowest: float
    highest: float | None = None

    def findings(self) -> list[Finding]:
        value = col(self.column)
        is_invalid = value.isNull() | (value < self.lowest)
        if self.highest is not None:
            is_invalid |= value > self.highest
        reason = when(value.isNull(), "missing").otherwise(
            _violation_direction(value, self.lowest)
        )
        return [Finding(is_invalid, {"cell_value": value, "reason": reason})]


@dataclass(frozen=True)
class DatesWithin(RowRule):
    """Dates must be null or within inclusive bounds."""

    columns: Sequence[str]
    first: date
    last: date

    def findings(self) -> list[Finding]:
        date_cols = {name: col(name) for name in self.columns}
        return [
            Finding(
                ~date_col.between(self.first, self.last),
                {
                    "column_name": name,
                    "cell_date": date_col,
                    "reason": _violation_direction(date_col, self.first),
                },
            )
            for name, date_col in date_cols.items()
        ]


def _violation_direction(value: Column, lower_bound: float | date) -> Column:
    return when(value < lower_bound, "below").otherwise("above")


@dataclass(frozen=True)
class NotBefore(RowRule):
    """Dates must not precede the row's ``start`` date. A comparison passes if either is null."""

    start: str
    columns: Sequence[str]

    def findings(self) -> list[Finding]:
        start = col(self.start)
        return [
            Finding(
                col(name) < start,
                {
                    "column_name": name,
                    "start_date": start,
                    "cell_date": col(name),
                    "days_early": datediff(start, name),
                },
            )
            for name in self.columns
        ]


@dataclass(frozen=True)
class AmountIsProduct(RowRule):
    """Amount must equal quantity times price, and all three must be non-null and positive."""

    amount: str
    quantity: str
    price: str

    def findings(self) -> list[Finding]:
        amount = col(self.amount)
        quantity = col(self.quantity)
        price = col(self.price)
        # Cast to double to avoid overflow; it's exact whenever the product could equal a 32-bit amount.
        flags = {
            "has_null": amount.isNull() | quantity.isNull() | price.isNull(),
            "not_positive": least(amount, quantity, price) <= 0,
            "mismatch": amount != quantity * price.cast("double"),
        }
        non_null_flags = {
            name: coalesce(flag, lit(False)) for name, flag in flags.items()
        }
        return [Finding(any_of(flags.values()), non_null_flags)]


@dataclass(frozen=True)
class Unique(Rule):
    """Key values must be unique, treating nulls as equal. A ``required`` key must be non-null."""

    key: str
    required: bool = False

    def violations(self, df: DataFrame, tables: Tables) -> DataFrame:
        key = col(self.key)
        return (
            df.groupBy(key)
            .agg(count("*").alias("row_count"))
            .filter((col("row_count") > 1) | (key.isNull() & lit(self.required)))
            .select(key.cast("string").alias("key_value"), "row_count")
        )


class ForeignKey(NamedTuple):
    """A column whose values must exist in a column of a parent table."""

    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class ForeignKeysExist(Rule):
    """Each foreign key must exist in its parent table. A null key is a violation."""

    keys: Sequence[ForeignKey]

    def violations(self, df: DataFrame, tables: Tables) -> DataFrame:
        parent_keys = {
            key.column: tables[key.parent].select(key.parent_column)
            for key in self.keys
        }
        return flag_missing_keys(df, parent_keys).filter(
            any_of(col(f"missing_{key}") for key in parent_keys)
        )

    def narrowed(self, df: DataFrame) -> DataFrame:
        # The join salt hashes all columns, which would prevent column pruning in the scan.
        return df.select(*(key.column for key in self.keys))
