"""Source row factories with sensible defaults, and a dataset small enough to verify by hand.

All people and products are synthetic test data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from starwright.sources.tables import SOURCE_COLUMNS

BASE_TIMESTAMP = datetime(2024, 1, 1)


def line(
    order_num="SO1",
    product="KT-PN-1",
    customer=1,
    ordered=20240101,
    quantity=2,
    price=5,
    at=BASE_TIMESTAMP,
) -> tuple:
    return (
        order_num,
        product,
        customer,
        ordered,
        None,
        None,
        quantity * price,
        quantity,
        price,
        at,
    )


def customer(
    customer_id=1, code="C1", first_name="ann", status="S", at=BASE_TIMESTAMP
) -> tuple:
    return (customer_id, code, first_name, "example", status, "F", "2020-01-01", at)


def product(version_id=1, code="KT-PN-1", cost=3, start=date(2020, 1, 1)) -> tuple:
    return (version_id, code, "Steel Pan", cost, "R ", start, None)


def build_valid_tables() -> dict[str, list[tuple]]:
    """Return source tables that pass every check, with three order lines worth 10, 21 and 4."""
    return {
        "crm_sales_details": [
            line("SO1", "KT-PN-1", 1),
            line("SO1", "KT-PN-2", 1, quantity=3, price=7),
            line("SO2", "KT-PN-1", 2, ordered=20240215, quantity=1, price=4),
        ],
        "crm_cust_info": [customer(1), customer(2, "C2", "bo")],
        "crm_prd_info": [product(1), product(2, "KT-PN-2")],
        "erp_cust_info": [("NAS001", "1980-05-06", "Female", BASE_TIMESTAMP)],
        "erp_loc_info": [("A-002", "Nordia", BASE_TIMESTAMP)],
        "erp_px_cat_info": [("KT_PN", "Kitchen", "Pans", "No")],
        "marketing_salesperson": [("R1", "Cy Sample", "North", "cy@example.com")],
        "marketing_discount_info": [("D1", "Spring", 10, "true")],
        "marketing_salesperson_sales": [("R1", "SO1", BASE_TIMESTAMP)],
        "marketing_sales_discount": [("D1", "SO2", BASE_TIMESTAMP)],
    }


def to_csv_extracts(tables: Mapping[str, Sequence[tuple]]) -> dict[str, str]:
    """Serialize each table to CSV text, keyed by its file path."""

    def to_csv(table: str) -> str:
        header = tuple(SOURCE_COLUMNS[table])
        rows = [header, *(row[: len(header)] for row in tables[table])]
        return "".join(
            ",".join("" if c is None else str(c) for c in row) + "\n" for row in rows
        )

    return {
        f"source_{table.replace('_', '/', 1)}.csv": to_csv(table) for table in tables
    }
