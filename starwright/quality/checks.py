"""Run numbered checks on named tables to list violations, build a report or block a load."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from starwright.operators.frames import named_struct, union_by_name, aggregate_to_rows
from starwright.quality.rules import RowRule, Rule
from starwright.sources.tables import Tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Check:
    """A rule applied to a table, with a number that identifies it in reports and alerts."""

    number: int
    table: str
    rule: Rule

    def violations(self, tables: Tables) -> DataFrame:
        """Return the rule's violations, labelled with ``check_no`` and ``table_name``."""
        labels = {"check_no": lit(self.number), "table_name": lit(self.table)}
        return self.rule.violations(tables[self.table], tables).withColumns(labels)

    def to_count(self, tables: Tables) -> DataFrame:
        """Return one row per violation for counting, reading as few columns as possible."""
        return self.rule.violations(self.rule.narrowed(tables[self.table]), tables)


class QualityError(RuntimeError):
    """Raised when a check that guards a load fails."""

    def __init__(self, check: Check, violations: int) -> None:
        super().__init__(
            f"check {check.number} on {check.table} has {violations} violations: {check.rule}"
        )
        self.check = check
        self.violations = violations


def list_violations(
    checks: Sequence[Check], tables: Tables, *columns: str
) -> DataFrame:
    """Union the violations of checks with the same rule type, selecting the given columns."""
    return union_by_name(check.violations(tables).select(*columns) for check in checks)


def build_check_report(checks: Sequence[Check], tables: Tables) -> DataFrame:
    """Return one row per check with its violation count. Row rules share one scan per table."""

    def build_result_struct(check: Check, violation_count: Column) -> Column:
        return named_struct(
            check_no=check.number, table_name=check.table, violations=violation_count
        )

    row_rule_aggs, count_dfs = defaultdict(list), []
    for check in checks:
        if isinstance(check.rule, RowRule):
            row_rule_aggs[check.table].append(
                build_result_struct(check, check.rule.times_broken())
            )
        else:
            count_dfs.append(
                aggregate_to_rows(
                    check.to_count(tables), [build_result_struct(check, count("*"))]
                )
            )
    count_dfs += [
        aggregate_to_rows(tables[table], aggs) for table, aggs in row_rule_aggs.items()
    ]
    return union_by_name(count_dfs).withColumn("passed", col("violations") == 0)


def enforce(checks: Sequence[Check], tables: Tables) -> None:
    """Run the checks in order and raise ``QualityError`` on the first failure."""
    for check in checks:
        if violations := check.to_count(tables).count():
            raise QualityError(check, violations)
        log.info("Check %s on %s passed", check.number, check.table)
