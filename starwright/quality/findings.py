"""Jobs that report check results and list the violating rows for each rule type.

In the listings, ``row_key`` is the raw value of the first column, used to locate the source row.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from starwright.defaults import RUN_DATE
from starwright.operators.frames import union_by_name
from starwright.plans.catalog import CATALOG, load_catalog
from starwright.plans.gold import (
    FACT,
    STAR_TABLES,
    build_fact,
    load_dimensions,
    read_star,
)
from starwright.plans.silver import build_silver
from starwright.quality import rules
from starwright.quality.checks import Check, list_violations, build_check_report
from starwright.quality.suites import CheckedTables, silver_checks, star_checks
from starwright.sources.lake import GOLD, Lake
from starwright.sources.scratch import materialize
from starwright.sources.tables import SourceTables

_LOCATION_COLUMNS = ("check_no", "table_name", "row_key")


def _open_checked_tables(spark: SparkSession, source_dir: str) -> CheckedTables:
    return CheckedTables(SourceTables(spark, source_dir))


def _checks_by_rule_type(
    rule_type: type[rules.Rule], run_date: date = RUN_DATE
) -> list[Check]:
    return [
        check for check in silver_checks(run_date) if isinstance(check.rule, rule_type)
    ]


def dq_silver_report(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run all nineteen Silver checks and count the violations of each.

    Unlike the quality gate, this continues after a failure, so every check is reported.
    """
    return build_check_report(
        silver_checks(run_date), _open_checked_tables(spark, source_dir)
    )


def dq_gold_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the five Gold checks on a lake's stored star schema, or on one built from the sources."""
    lake = Lake(spark, source_dir)
    if lake.has(GOLD, FACT):
        return build_check_report(star_checks(), read_star(lake))
    silver = build_silver(SourceTables(spark, source_dir))
    dimensions = load_dimensions(silver, Lake(spark))
    fact = build_fact(silver, dimensions, details=())
    fact_keys = materialize(fact.select("customer_key", "product_key"))
    return build_check_report(star_checks(), {**dimensions, FACT: fact_keys})


def dq_catalog_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the five star schema checks on a stored catalog, or on one built from the sources.

    Check 20 finds business codes shared by multiple customer ids.
    """
    lake = Lake(spark, source_dir)
    if all(lake.has(CATALOG, table) for table in STAR_TABLES):
        return build_check_report(star_checks(CATALOG), read_star(lake, CATALOG))
    return build_check_report(
        star_checks(CATALOG), load_catalog(SourceTables(spark, source_dir), Lake(spark))
    )


def dq_duplicate_or_null_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the business keys that are null or duplicated.

    A duplicate key causes join fan-out in the fact rows that reference it.
    """
    columns = ("check_no", "table_name", "key_value", "row_count")
    return list_violations(
        _checks_by_rule_type(rules.Unique),
        _open_checked_tables(spark, source_dir),
        *columns,
    )


def dq_untrimmed_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the string values with leading or trailing spaces."""
    columns = (*_LOCATION_COLUMNS, "column_name", "cell_value")
    return list_violations(
        _checks_by_rule_type(rules.Trimmed),
        _open_checked_tables(spark, source_dir),
        *columns,
    )


def dq_numeric_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the product costs and discount percentages that are missing or out of range."""
    columns = (*_LOCATION_COLUMNS, "cell_value", "reason")
    return list_violations(
        _checks_by_rule_type(rules.NumberWithin),
        _open_checked_tables(spark, source_dir),
        *columns,
    )


def dq_date_range(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """List the order, shipping, due and birth dates that are outside their valid range.

    Unparseable dates aren't listed: Silver converts them to nulls, so they don't distort reports.
    """
    checks = _checks_by_rule_type(rules.DatesWithin, run_date)
    columns = (*_LOCATION_COLUMNS, "column_name", "cell_date", "reason")
    return list_violations(checks, _open_checked_tables(spark, source_dir), *columns)


def dq_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """List product versions that end before they start, and lines shipped or due too early."""
    columns = (
        "check_no",
        "row_key",
        "column_name",
        "start_date",
        "cell_date",
        "days_early",
    )
    return list_violations(
        _checks_by_rule_type(rules.NotBefore),
        _open_checked_tables(spark, source_dir),
        *columns,
    )


def dq_sales_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the order lines whose measures are null, non-positive or inconsistent.

    The raw measures are validated, before Silver fills in missing amounts.
    """
    line_columns = ("row_key", "sls_prd_key", "sls_sales", "sls_quantity", "sls_price")
    flag_columns = ("has_null", "not_positive", "mismatch")
    checks = _checks_by_rule_type(rules.AmountIsProduct)
    violations = list_violations(
        checks, _open_checked_tables(spark, source_dir), *line_columns, *flag_columns
    )
    return violations.withColumnRenamed("row_key", "sls_ord_num")


def dq_orphan_bridge_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the bridge rows that reference an unknown salesperson, discount or order.

    A row whose id and order are both unknown is listed under both checks.
    """
    tables = _open_checked_tables(spark, source_dir)
    return union_by_name(
        check.violations(tables)
        for check in _checks_by_rule_type(rules.ForeignKeysExist)
    ).select(
        "check_no",
        "table_name",
        coalesce("salesperson_id", "discount_id").alias("linked_id"),
        col("sls_ord_num").alias("order_num"),
    )
