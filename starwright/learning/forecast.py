"""Forecast monthly sales using a linear trend and additive monthly seasonality."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
)

from starwright.functions.dates import month_index
from starwright.plans.products import product_attributes
from starwright.reports.lines import dated_lines, sum_columns
from starwright.sources.tables import SourceTables

HISTORY_START = date(2022, 1, 1)
HISTORY_MONTHS = 36


def forecast_next_year(
    monthly_sales: DataFrame, series_column: str, start: date, months: int
) -> DataFrame:
    """Forecast the next twelve months of each series, given ``months`` of history from ``start``.

    ``monthly_sales`` holds ``sales_amount`` by ``series_column`` and ``order_month``; missing
    months are filled with 0. The least-squares fit has a closed form: regress amount on time, both
    centred on their calendar-month means, to get the slope. The fit passes through these means.
    """
    if months <= 12:
        raise ValueError(
            "telling trend from season takes more than twelve months of history"
        )
    position = col("position")
    offset = col("offset")
    elapsed_months = month_index("order_month") - month_index(lit(start))
    amounts_by_month = map_from_entries(collect_list(struct(position, "sales_amount")))
    gap_filled = (
        monthly_sales.groupBy(series_column, elapsed_months.alias("position"))
        .agg(*sum_columns("sales_amount"))
        .groupBy(series_column)
        .agg(amounts_by_month.alias("amounts"))
        .withColumn("position", explode(sequence(lit(0), lit(months - 1))))
        .withColumn("amount", coalesce(try_element_at("amounts", position), lit(0.0)))
    )
    season_window = Window.partitionBy(series_column, position % 12)
    series_window = Window.partitionBy(series_column)
    centred = gap_filled.withColumns(
        {
            "offset": position - avg(position).over(season_window),
            "level": avg("amount").over(season_window),
        }
    )
    slope = F.sum(offset * col("amount")).over(series_window) / F.sum(
        offset * offset
    ).over(series_window)
    return (
        centred.withColumn("monthly_trend", slope)
        .filter(position >= months - 12)
        .select(
            series_column,
            add_months(lit(start.replace(day=1)), position + 12).alias(
                "forecast_month"
            ),
            (col("level") + col("monthly_trend") * (offset + 12)).alias(
                "forecast_amount"
            ),
            "monthly_trend",
        )
    )


def forecast_category_sales(
    spark: SparkSession,
    source_dir: str,
    start: date = HISTORY_START,
    months: int = HISTORY_MONTHS,
) -> DataFrame:
    """Forecast monthly sales per product category for the year after the training period."""
    sources = SourceTables(spark, source_dir)
    year_offset, month_offset = divmod(start.month - 1 + months, 12)
    end_date = date(start.year + year_offset, month_offset + 1, 1) - timedelta(days=1)
    monthly_sales = (
        dated_lines(sources, start.replace(day=1), end_date)
        .groupBy("product_key", "order_month")
        .agg(*sum_columns("sales_amount"))
        .join(product_attributes(sources, "category"), "product_key", "left")
    )
    return forecast_next_year(monthly_sales, "category", start, months)
