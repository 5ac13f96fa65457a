"""Pre-load quality gate: stop at the first failed check, before any table is overwritten."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from starwright.defaults import RUN_DATE
from starwright.operators.frames import named_struct, explode_structs
from starwright.plans.silver import load_silver
from starwright.quality.checks import Check, QualityError, enforce
from starwright.quality.suites import CheckedTables, silver_checks
from starwright.sources.lake import Lake
from starwright.sources.tables import Tables


def load_silver_guarded(
    sources: Tables, lake: Lake, run_date: date = RUN_DATE
) -> Tables:
    """Overwrite Silver if all checks pass; otherwise raise ``QualityError`` without writing."""
    enforce(silver_checks(run_date), CheckedTables(sources))
    return load_silver(sources, lake)


def gate_outcome(
    spark: SparkSession, checks: Sequence[Check], failure: QualityError | None
) -> DataFrame:
    """Return each check's status: passed, failed, or skipped after an earlier failure."""

    def build_result_struct(check: Check) -> Column:
        if failure is None or check.number < failure.check.number:
            status, violations = "passed", 0
        elif check.number == failure.check.number:
            status, violations = "failed", failure.violations
        else:
            status, violations = "skipped", None
        return named_struct(
            check_no=check.number,
            table_name=check.table,
            status=status,
            violations=lit(violations).cast("bigint"),
        )

    return spark.range(1, numPartitions=1).select(
        explode_structs(map(build_result_struct, checks))
    )


def try_guarded_load(
    sources: Tables, lake: Lake, run_date: date = RUN_DATE
) -> DataFrame:
    """Run ``load_silver_guarded`` and return check statuses instead of raising ``QualityError``."""
    checks = silver_checks(run_date)
    try:
        load_silver_guarded(sources, lake, run_date)
    except QualityError as failure:
        return gate_outcome(lake.spark, checks, failure)
    return gate_outcome(lake.spark, checks, None)
