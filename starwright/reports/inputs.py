"""Report inputs: source tables cleaned on read, or a star schema already stored in a lake."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starwright.incremental.star import CURRENT_LAYER, CurrentStarSchema
from starwright.operators.joins import lookup_join
from starwright.plans.catalog import CATALOG, DIMENSIONS, LINE_CUSTOMER, LINE_PRODUCT
from starwright.plans.gold import FACT, read_star
from starwright.plans.orders import order_discounts, order_salespeople
from starwright.reports.lines import dated_lines, prepare_report_lines, order_lines
from starwright.sources.lake import Lake, without_technical_columns
from starwright.sources.tables import SourceTables, Tables


@dataclass(frozen=True)
class SourceInputs:
    """Order lines and catalog dimensions derived from the source ``tables``."""

    tables: Tables

    def lines(self) -> DataFrame:
        """Return all order lines; see ``order_lines``."""
        return order_lines(self.tables)

    def dated_lines(self, first: date = date.min, last: date = date.max) -> DataFrame:
        """Return the lines with an order date from ``first`` to ``last`` inclusive."""
        return dated_lines(self.tables, first, last)

    def dimension(self, name: str) -> DataFrame:
        """Return a catalog dimension without its surrogate key. Spark prunes unused columns."""
        return DIMENSIONS[name].rows(self.tables)

    def assignments(self, name: str) -> DataFrame:
        """Map each ``order_num`` to its business key in ``dim_salesperson`` or ``dim_discount``."""
        return (order_salespeople if name == "dim_salesperson" else order_discounts)(
            self.tables
        )

    def products(self, *attributes: str) -> DataFrame:
        """Return product ``attributes`` with ``product_key``, the join key to the order lines."""
        product_key = col("product_number").alias("product_key")
        return self.dimension("dim_products").select(product_key, *attributes)


class StarInputs(SourceInputs):
    """Order lines and catalog dimensions read from the ``tables`` of a stored star schema."""

    def lines(self) -> DataFrame:
        renames = {
            "order_number": "order_num",
            "shipping_date": "ship_date",
            LINE_CUSTOMER: "customer_id",
            LINE_PRODUCT: "product_key",
        }
        detail_cols = ("order_date", "due_date", "quantity", "price", "sales_amount")
        return prepare_report_lines(
            self.tables[FACT].select(*renames, *detail_cols).withColumnsRenamed(renames)
        )

    def dated_lines(self, first: date = date.min, last: date = date.max) -> DataFrame:
        bounds = (lit(day.isoformat()).cast("date") for day in (first, last))
        return self.lines().filter(col("order_date").between(*bounds))

    def dimension(self, name: str) -> DataFrame:
        return without_technical_columns(self.tables[name]).drop(
            DIMENSIONS[name].surrogate
        )

    def assignments(self, name: str) -> DataFrame:
        business_key = DIMENSIONS[name].business_key
        surrogate_key = DIMENSIONS[name].surrogate
        orders = self.tables[FACT].select(
            col("order_number").alias("order_num"), surrogate_key
        )
        key_map = self.tables[name].select(surrogate_key, business_key)
        return lookup_join(orders.dropna().distinct(), key_map, surrogate_key).select(
            "order_num", business_key
        )


def report_inputs(spark: SparkSession, input_dir: str, star: str = "") -> SourceInputs:
    """Read the source tables in ``input_dir`` or, for a lake, its ``catalog`` or ``current`` star."""
    if not star:
        return SourceInputs(SourceTables(spark, input_dir))
    if star not in (CATALOG, CURRENT_LAYER):
        raise ValueError(f"star must be {CATALOG} or {CURRENT_LAYER}")
    lake = Lake(spark, input_dir)
    return StarInputs(
        read_star(lake, CATALOG) if star == CATALOG else CurrentStarSchema(lake).read()
    )
