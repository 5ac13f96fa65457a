"""Order line preparation and measures shared by all reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, year

from starwright.functions.dates import to_date_key, month_start
from starwright.functions.numbers import total
from starwright.functions.text import non_empty
from starwright.plans.silver import clean_sales
from starwright.sources.tables import Tables


def order_lines(sources: Tables) -> DataFrame:
    """Return cleaned lines, duplicates included, with order month and year and null amounts as 0."""
    return prepare_report_lines(clean_sales(sources["crm_sales_details"]))


def dated_lines(
    sources: Tables, first: date = date.min, last: date = date.max
) -> DataFrame:
    """Return the ``order_lines`` with an order date from ``first`` to ``last`` inclusive."""
    in_period = col("sls_order_dt").between(to_date_key(first), to_date_key(last))
    lines = prepare_report_lines(
        clean_sales(sources["crm_sales_details"].filter(in_period))
    )
    return lines.filter(col("order_date").isNotNull())


def prepare_report_lines(cleaned_lines: DataFrame) -> DataFrame:
    """Add order month and year to cleaned lines and fill null sales amounts with 0."""
    return cleaned_lines.withColumns(
        {
            "sales_amount": coalesce("sales_amount", lit(0.0)),
            "order_month": month_start("order_date"),
            "order_year": year("order_date"),
        }
    )


def line_count() -> Column:
    """Return an aggregate that counts order lines."""
    return count("*").alias("line_count")


def order_count() -> Column:
    """Return an aggregate that counts distinct orders, ignoring empty order numbers."""
    return count_distinct(non_empty("order_num")).alias("order_count")


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to that column's name."""
    return [total(name).alias(name) for name in names]
