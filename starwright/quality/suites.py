"""The warehouse's twenty-four checks: 1 to 19 on Silver's inputs, 20 to 24 on the star schema."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trim

from starwright.defaults import MIN_BIRTH_DATE, MIN_SALES_DATE, MAX_SALES_DATE, RUN_DATE
from starwright.functions.dates import number_date, text_date
from starwright.quality.checks import Check
from starwright.quality.rules import (
    AmountIsProduct,
    DatesWithin,
    ForeignKey,
    NotBefore,
    NumberWithin,
    ForeignKeysExist,
    Trimmed,
    Unique,
)
from starwright.sources.lake import GOLD
from starwright.sources.tables import Tables

SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
SALES_DATE_RANGE = DatesWithin(SALES_DATES, MIN_SALES_DATE, MAX_SALES_DATE)
SALES_DATE_ORDER = NotBefore("sls_order_dt", ["sls_ship_dt", "sls_due_dt"])
SALES_MEASURES = AmountIsProduct("sls_sales", "sls_quantity", "sls_price")


def silver_checks(run_date: date = RUN_DATE) -> list[Check]:
    """Return the source table checks in the order the quality gate runs them."""

    def build_fk_rule(column: str, parent: str) -> ForeignKeysExist:
        return ForeignKeysExist([ForeignKey(column, parent, column)])

    return [
        Check(1, "crm_cust_info", Unique("cst_id", required=True)),
        Check(2, "crm_cust_info", Trimmed(["cst_key"])),
        Check(3, "crm_prd_info", Unique("prd_id", required=True)),
        Check(4, "crm_prd_info", Trimmed(["prd_nm"])),
        Check(5, "crm_prd_info", NumberWithin("prd_cost", 0)),
        Check(6, "crm_prd_info", NotBefore("prd_start_dt", ["prd_end_dt"])),
        Check(7, "crm_sales_details", SALES_DATE_RANGE),
        Check(8, "crm_sales_details", SALES_DATE_ORDER),
        Check(9, "crm_sales_details", SALES_MEASURES),
        Check(10, "erp_cust_info", DatesWithin(["bdate"], MIN_BIRTH_DATE, run_date)),
        Check(11, "erp_px_cat_info", Trimmed(["cat", "subcat", "maintenance"])),
        Check(12, "marketing_salesperson", Unique("salesperson_id", required=True)),
        Check(13, "marketing_salesperson", Trimmed(["name", "region", "email"])),
        Check(14, "marketing_discount_info", Unique("discount_id", required=True)),
        Check(15, "marketing_discount_info", NumberWithin("percent", 0, 100)),
        Check(
            16,
            "marketing_salesperson_sales",
            build_fk_rule("salesperson_id", "marketing_salesperson"),
        ),
        Check(
            17,
            "marketing_salesperson_sales",
            build_fk_rule("sls_ord_num", "crm_sales_details"),
        ),
        Check(
            18,
            "marketing_sales_discount",
            build_fk_rule("discount_id", "marketing_discount_info"),
        ),
        Check(
            19,
            "marketing_sales_discount",
            build_fk_rule("sls_ord_num", "crm_sales_details"),
        ),
    ]


def star_checks(layer: str = GOLD) -> list[Check]:
    """Return a layer's star schema checks. Only a line's salesperson and discount keys are optional.

    The catalog's surrogate keys are unique by construction, so its business codes are checked instead.
    """
    if layer == GOLD:
        surrogate_suffix = "sk"
        unique_keys = ("customer_key", "product_key", "salesperson_key", "discount_key")
    else:
        surrogate_suffix = "key"
        unique_keys = (
            "customer_number",
            "product_number",
            "salesperson_id",
            "discount_id",
        )
    required_keys = [
        ForeignKey("customer_key", "dim_customers", f"customer_{surrogate_suffix}"),
        ForeignKey("product_key", "dim_products", f"product_{surrogate_suffix}"),
    ]
    customer_rule, product_rule, salesperson_rule, discount_rule = map(
        Unique, unique_keys
    )
    return [
        Check(20, "dim_customers", customer_rule),
        Check(21, "dim_products", product_rule),
        Check(22, "dim_salesperson", salesperson_rule),
        Check(23, "dim_discount", discount_rule),
        Check(24, "fact_sales", ForeignKeysExist(required_keys)),
    ]


# Keys and dates are parsed as in Silver before validation; all other columns are checked raw.
_COLUMN_PARSERS = {
    **dict.fromkeys(("sls_ord_num", "salesperson_id", "discount_id"), trim),
    **dict.fromkeys(SALES_DATES, number_date),
    "bdate": text_date,
}


def prepare_for_checks(df: DataFrame) -> DataFrame:
    """Parse a source table's keys and dates, and add its raw first column as a string ``row_key``."""
    parsed_columns = {
        name: _COLUMN_PARSERS[name](name)
        for name in df.columns
        if name in _COLUMN_PARSERS
    }
    return df.withColumns(
        {"row_key": col(df.columns[0]).cast("string"), **parsed_columns}
    )


class CheckedTables(Mapping[str, DataFrame]):
    """Source tables with ``prepare_for_checks`` applied, each opened lazily on first access."""

    def __init__(self, sources: Tables) -> None:
        self._sources = sources
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = prepare_for_checks(self._sources[table])
        return self._opened[table]

    def __iter__(self) -> Iterator[str]:
        return iter(self._sources)

    def __len__(self) -> int:
        return len(self._sources)
