"""Tests that compare job output with hand-computed results on small synthetic tables."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from starwright.jobs import all_jobs, get_job_options
from starwright.plans.catalog import CATALOG, LOAD_DATE, load_catalog
from starwright.plans.gold import STAR_TABLES
from starwright.sources.lake import Lake
from starwright.sources.tables import SourceTables
from tests.shop import BASE_TIMESTAMP, customer, line, product
from tests.support import assert_same_rows, write_sources

A, B = "KT-PN-1", "KT-PN-2"
JAN_23 = date(2023, 1, 1)
JAN_24 = date(2024, 1, 1)
FEB_24 = date(2024, 2, 1)
LATER_TIMESTAMP = datetime(2024, 6, 1)

# Six order lines worth 10, 20, 20, 40, 40 and -5. In 2024, both products and two salespeople tie.
SOURCE_TABLES = {
    "crm_sales_details": [
        ("SO1", A, 1, 20230110, 20230111, 20230120, 10, 2, 5, BASE_TIMESTAMP),
        ("SO2", A, 1, 20240105, 20240107, 20240106, 20, 2, 10, BASE_TIMESTAMP),
        (" SO2", B, 1, 20240105, 20240109, None, None, 1, 20, BASE_TIMESTAMP),
        ("SO3", f" {A}", 2, 20240108, 20240118, 20240201, 40, 4, 10, BASE_TIMESTAMP),
        ("SO4", B, 2, 20240201, 20240131, None, 40, 2, 20, BASE_TIMESTAMP),
        ("", "XX", 99, 0, None, None, -5, None, None, BASE_TIMESTAMP),
    ],
    "crm_cust_info": [
        (1, "C1", "ann", "example", "M", "F", "2023-03-01", datetime(2023, 6, 1)),
        (1, "C1", "ann", "example", "S", "F", "2023-01-15", datetime(2024, 1, 5, 23)),
        (2, "C2", "bo", "sample", "S", None, "2023-01-20", datetime(2024, 1, 25)),
        (3, "C2", " ", "é" * 51, "M", "F", "2024-02-01", LATER_TIMESTAMP),
        (4, None, None, None, None, None, "soon", LATER_TIMESTAMP),
    ],
    "crm_prd_info": [product(1, A, 3), product(2, A, 4, JAN_24), product(3, B, None)],
    "erp_cust_info": [
        ("N01", "1985-05-06", "Male", BASE_TIMESTAMP),
        ("N02", "1900-01-01", " male", BASE_TIMESTAMP),
        ("N77", None, None, BASE_TIMESTAMP),
        ("N03 ", None, "M", BASE_TIMESTAMP),
    ],
    "erp_loc_info": [("N01", "Nordia", BASE_TIMESTAMP), ("N01", " ", LATER_TIMESTAMP)],
    "erp_px_cat_info": [("KT_PN", "Kitchen", "Pans", "No")],
    "marketing_salesperson": [
        ("R1", "Cy", "North", None),
        ("R2", "Di", "North", None),
        ("R3", "Ed", None, None),
    ],
    "marketing_discount_info": [
        ("D1", "", 10, "yes"),
        ("D2", "", 101, "0"),
        ("D3", "", 5, "?"),
    ],
    "marketing_salesperson_sales": [
        ("R3", "SO1", BASE_TIMESTAMP),
        ("R2", "SO2", BASE_TIMESTAMP),
        ("R1", "SO2", LATER_TIMESTAMP),
        ("R2", "SO3", BASE_TIMESTAMP),
        ("R9", "SO4", BASE_TIMESTAMP),
    ],
    "marketing_sales_discount": [
        ("D1", "SO2", BASE_TIMESTAMP),
        ("D2", "SO3", BASE_TIMESTAMP),
    ],
}

EXPECTED_REPORTS = {
    "report_sales_monthly": [
        (JAN_23, 1, 1, 1, 2, 10.0),
        (JAN_24, 3, 2, 2, 7, 80.0),
        (FEB_24, 1, 1, 1, 2, 40.0),
        (None, 1, 0, 1, 0, -5.0),
    ],
    "report_sales_by_category": [
        ("Kitchen", "Pans", 5, 4, 11, 130.0, 1.04),
        (None, None, 1, 0, 0, -5.0, -0.04),
    ],
    "report_sales_by_region": [
        (2023, None, 1, 1, 1, 10.0),
        (2024, "North", 2, 3, 2, 80.0),
        (2024, None, 0, 1, 1, 40.0),
        (None, None, 0, 1, 0, -5.0),
    ],
    "report_sales_by_discount": [
        ("D1", 10.0, True, 2, 1, 40.0, 4.0),
        ("D2", 101.0, False, 1, 1, 40.0, None),
        ("D3", 5.0, None, 0, 0, 0.0, 0.0),
        (None, None, None, 3, 2, 45.0, None),
    ],
    "report_sales_by_demographics": [
        ("Nordia", "F", "S", 1980, 1, 3, 50.0),
        (None, "M", "S", None, 1, 2, 80.0),
        (None, None, None, None, 0, 1, -5.0),
    ],
    "report_salesperson_ranking": [
        (2023, "R3", "Ed", None, 1, 10.0, 1, 1.0),
        (2024, "R1", "Cy", "North", 1, 40.0, 1, 0.5),
        (2024, "R2", "Di", "North", 1, 40.0, 1, 0.5),
    ],
    "report_customer_value": [
        (1, 2, 2, 50.0, date(2023, 1, 10), date(2024, 1, 5), 25.0, 2),
        (2, 2, 2, 80.0, date(2024, 1, 8), FEB_24, 40.0, 1),
        (3, 0, 0, 0.0, None, None, None, 3),
        (4, 0, 0, 0.0, None, None, None, 3),
    ],
    "report_product_margin": [
        (A, 3, 0, 70.0, 30.0, 40.0, 4 / 7),
        (B, 0, 2, 0.0, 0.0, 0.0, None),
        ("XX", 0, 1, 0.0, 0.0, 0.0, None),
    ],
    "report_top_products": [
        (2023, "Kitchen", 1, A, "Steel Pan", 10.0),
        (2024, "Kitchen", 1, A, "Steel Pan", 60.0),
        (2024, "Kitchen", 2, B, "Steel Pan", 60.0),
    ],
    "report_sales_cube": [
        *((level, None, None, None, 1, 1, -5.0) for level in range(6)),
        (0, 2023, "Kitchen", "Nordia", 1, 1, 10.0),
        (0, 2024, "Kitchen", "Nordia", 2, 1, 40.0),
        (0, 2024, "Kitchen", None, 2, 1, 80.0),
        (1, 2023, "Kitchen", None, 1, 1, 10.0),
        (1, 2024, "Kitchen", None, 4, 2, 120.0),
        (2, 2023, None, "Nordia", 1, 1, 10.0),
        (2, 2024, None, "Nordia", 2, 1, 40.0),
        (2, 2024, None, None, 2, 1, 80.0),
        (3, 2023, None, None, 1, 1, 10.0),
        (3, 2024, None, None, 4, 2, 120.0),
        (4, None, "Kitchen", "Nordia", 3, 1, 50.0),
        (4, None, "Kitchen", None, 2, 1, 80.0),
        (5, None, "Kitchen", None, 5, 2, 130.0),
        (6, None, None, "Nordia", 3, 1, 50.0),
        (6, None, None, None, 3, 2, 75.0),
        (7, None, None, None, 6, 3, 125.0),
    ],
    "report_sales_growth": [
        ("R", JAN_23, 10.0, 10.0, None, None, None),
        ("R", JAN_24, 80.0, 80.0, None, 10.0, 8.0),
        ("R", FEB_24, 40.0, 120.0, 80.0, None, None),
    ],
    "report_shipping_times": [
        (JAN_23, 1, 1, 0, 1.0, 1, 1),
        (JAN_24, 3, 3, 1, 16 / 3, 4, 10),
        (FEB_24, 1, 0, 0, None, None, None),
    ],
    "report_cohort_retention": [
        (JAN_23, 0, 2, 1, 0.5),
        (JAN_23, 12, 2, 2, 1.0),
        (JAN_23, 13, 2, 1, 0.5),
    ],
    "fact_daily_backlog": [
        (date(2023, 1, 10), "Kitchen", 1, 1, 2, 10.0, date(2023, 1, 10)),
        *(
            (date(2024, 1, day), "Kitchen", 2, 1, 3, 40.0, date(2024, 1, 5))
            for day in (5, 6)
        ),
        (date(2024, 1, 7), "Kitchen", 1, 1, 1, 20.0, date(2024, 1, 5)),
        (date(2024, 1, 8), "Kitchen", 2, 2, 5, 60.0, date(2024, 1, 5)),
        *(
            (date(2024, 1, day), "Kitchen", 1, 1, 4, 40.0, date(2024, 1, 8))
            for day in range(9, 18)
        ),
    ],
    "fact_fanout_audit": [
        ("customer", 3, 2, 9, 50.0),
        ("product", 3, 2, 9, 70.0),
        ("salesperson", 2, 2, 8, 40.0),
        ("discount", 0, 1, 6, 0.0),
        ("all", 4, 8, 20, 270.0),
    ],
    "crm_erp_reconciliation": [
        (1, 2, 1, "both", True),
        (2, 1, 1, "both", False),
        (3, 1, 0, "crm_only", False),
        (4, 1, 0, "crm_only", False),
        (77, 0, 1, "erp_only", False),
        (None, 0, 1, "no_id", False),
    ],
    "catalog_fact_orders": [
        (
            "SO1",
            1,
            3,
            None,
            date(2023, 1, 10),
            date(2023, 1, 11),
            date(2023, 1, 20),
            1,
            2,
            10.0,
        ),
        (
            "SO2",
            1,
            1,
            1,
            date(2024, 1, 5),
            date(2024, 1, 9),
            date(2024, 1, 6),
            2,
            3,
            40.0,
        ),
        ("SO3", 2, 2, 2, date(2024, 1, 8), date(2024, 1, 18), FEB_24, 1, 4, 40.0),
        ("SO4", 2, None, None, FEB_24, date(2024, 1, 31), None, 1, 2, 40.0),
    ],
    "customer_golden_records": [
        (1, 1, "C1", "Ann", "Example", "S", "F", date(2023, 1, 15)),
        (2, 2, "C2", "Bo", "É" + "é" * 50, "M", "F", date(2023, 1, 20)),
        (4, 1, None, None, None, None, None, None),
    ],
    "dq_catalog_report": [
        (20, "dim_customers", 1, False),
        (21, "dim_products", 0, True),
        (22, "dim_salesperson", 0, True),
        (23, "dim_discount", 0, True),
        (24, "fact_sales", 1, False),
    ],
}

SALES_FILE = "a/source_crm/Sales_Details.csv"
TWICE_FILE = "source_erp/twice.csv"
EDGE_CASE_TABLES = {
    "crm_sales_details": [
        ("none", A, 1, 0, 0, 0, 10, 2, 5, BASE_TIMESTAMP),
        ("none", A, 1, 0, 0, 0, 10, 2, 5, LATER_TIMESTAMP),
        ("amount", A, 1, 0, 0, 0, 7, 3, 999999999, BASE_TIMESTAMP),
        ("price", A, 1, 0, 0, 0, 10, 4, -1, BASE_TIMESTAMP),
        ("quantity", A, 1, 0, 0, 0, 10, None, 5, BASE_TIMESTAMP),
        ("impossible", A, 1, 0, 0, 0, 11, 0, 5, BASE_TIMESTAMP),
        ("impossible", A, 1, 0, 0, 0, None, 2, None, BASE_TIMESTAMP),
    ],
    "crm_prd_info": [
        (1, A, "", 1, "", JAN_23, date(2022, 1, 1)),
        (2, f"{A} ", "", 1, "", JAN_23, date(2023, 12, 31)),
        (3, A, "", 1, "", JAN_24, FEB_24),
        (4, A, "", 1, "", None, None),
    ],
    "landing_files": [
        (
            SALES_FILE,
            '\ufeff SLS_Price,"a,b"\r\n 2.5,1\r\n\r\nn/a\r\n,3000000000,x',
            BASE_TIMESTAMP,
        ),
        (TWICE_FILE, "É,é ,\n1,2,3\n", BASE_TIMESTAMP),
        ("source_erp/loc_info.csv", "cntry,cid\nTRUE,2024-02-29\n", BASE_TIMESTAMP),
        ("source_erp/old/loc_info.csv", "", BASE_TIMESTAMP),
    ],
}

EXPECTED_REPAIR_AND_FILE_ROWS = {
    "repair_sales_measures": [
        *[("none", A, 2, 5.0, 10.0, "none")] * 2,
        ("amount", A, 3, 999999999.0, 2999999997.0, "amount"),
        ("price", A, 4, 2.5, 10.0, "price"),
        ("quantity", A, 2, 5.0, 10.0, "quantity"),
        ("impossible", A, 0, 5.0, 11.0, "impossible"),
        ("impossible", A, 2, None, None, "impossible"),
    ],
    "dq_repeated_order_lines": [
        ("none", A, 2, 1, "copy", 20.0),
        ("impossible", A, 2, 2, "correction", 11.0),
    ],
    "product_validity_repair": [
        (1, A, JAN_23, date(2022, 1, 1), date(2023, 12, 31), True),
        (2, A, JAN_23, date(2023, 12, 31), date(2023, 12, 31), False),
        (3, A, JAN_24, FEB_24, None, True),
        (4, A, None, None, None, False),
    ],
    "source_file_discovery": [
        (SALES_FILE, True, "crm", "sales_details", "bronze/crm/sales_details", 49),
        (TWICE_FILE, True, "erp", "twice", "bronze/erp/twice", 14),
        ("source_erp/loc_info.csv", True, "erp", "loc_info", "bronze/erp/loc_info", 26),
        ("source_erp/old/loc_info.csv", False, None, None, None, 0),
    ],
    "csv_header_normalization": [
        (SALES_FILE, 1, " SLS_Price", "sls_price", True),
        (SALES_FILE, 2, "a,b", "a,b", True),
        (TWICE_FILE, 1, "É", "é", False),
        (TWICE_FILE, 2, "é ", "é", False),
        (TWICE_FILE, 3, "", "", False),
        ("source_erp/loc_info.csv", 1, "cntry", "cntry", True),
        ("source_erp/loc_info.csv", 2, "cid", "cid", True),
    ],
    "csv_schema_inference": [
        (SALES_FILE, "sls_price", "string", 2),
        (SALES_FILE, "a,b", "bigint", 2),
        ("source_erp/loc_info.csv", "cntry", "boolean", 1),
        ("source_erp/loc_info.csv", "cid", "date", 1),
    ],
    "csv_typed_sales_read": [
        (SALES_FILE, *[None] * 8, 2.5, "", False),
        (SALES_FILE, *[None] * 8, None, "sls_price", True),
        (SALES_FILE, *[None] * 8, None, "", True),
    ],
    "source_schema_drift": [
        ("source_erp/loc_info.csv", "erp", "loc_info", "reordered", "", ""),
        (
            *(SALES_FILE, "crm", "sales_details", "missing"),
            "sls_cust_id,sls_due_dt,sls_ord_num,sls_order_dt,"
            "sls_prd_key,sls_quantity,sls_sales,sls_ship_dt",
            "a,b",
        ),
    ],
}

STAR_SCHEMA_REPORTS = [
    name for name in EXPECTED_REPORTS if "star" in get_job_options(all_jobs()[name])
]


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("shop"), SOURCE_TABLES)


@pytest.fixture(scope="module")
def star_only(spark, shop, tmp_path_factory):
    """Build a lake with only the catalog star schema, so reports can't fall back on sources."""
    lake = Lake(spark, tmp_path_factory.mktemp("lake"))
    load_catalog(SourceTables(spark, shop), lake)
    return lake


@pytest.fixture(scope="module")
def results(spark, shop, star_only, tmp_path_factory):
    """Run all jobs concurrently, since a single small job can't keep the cores busy."""

    def run_job(job: str, source_dir: str, **options) -> list:
        return all_jobs()[job](spark.newSession(), source_dir, **options).collect()

    edge_case_dir = write_sources(tmp_path_factory.mktemp("oddities"), EDGE_CASE_TABLES)
    pool = ThreadPoolExecutor(5)
    lake_dir = star_only.root
    yield {
        **{job: pool.submit(run_job, job, shop) for job in EXPECTED_REPORTS},
        **{
            job: pool.submit(run_job, job, edge_case_dir)
            for job in EXPECTED_REPAIR_AND_FILE_ROWS
        },
        **{
            (job, CATALOG): pool.submit(run_job, job, lake_dir, star=CATALOG)
            for job in STAR_SCHEMA_REPORTS
        },
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXPECTED_REPORTS | EXPECTED_REPAIR_AND_FILE_ROWS)
def test_job_returns_expected_rows(results, job):
    assert_same_rows(
        results[job].result(), (EXPECTED_REPORTS | EXPECTED_REPAIR_AND_FILE_ROWS)[job]
    )


@pytest.mark.parametrize("job", STAR_SCHEMA_REPORTS)
def test_report_from_persisted_star_schema_returns_expected_rows(results, job):
    assert_same_rows(results[job, CATALOG].result(), EXPECTED_REPORTS[job])


def test_persisted_star_schema_has_expected_dq_report_and_load_date(spark, star_only):
    dq_rows = all_jobs()["dq_catalog_report"](spark, star_only.root).collect()
    assert_same_rows(dq_rows, EXPECTED_REPORTS["dq_catalog_report"])
    for table in STAR_TABLES:
        ((load_date,),) = (
            star_only.read(CATALOG, table).select(LOAD_DATE).distinct().collect()
        )
        assert abs((load_date - date.today()).days) <= 1


def test_asof_join_uses_customer_version_at_end_of_order_date(spark, shop):
    lines_df = all_jobs()["fact_customer_version_asof"](spark, shop)
    actual = lines_df.select("order_num", "version_no", "marital_status").collect()
    unmatched = [(order, None, None) for order in ("SO1", "SO3", "")]
    assert_same_rows(
        actual, [("SO2", 2, "S"), ("SO2", 2, "S"), ("SO4", 1, "S"), *unmatched]
    )


def test_profiles_count_raw_values_and_use_native_types_for_min_max(spark, shop):
    profile, lengths = (
        {row.column_name: row[2:] for row in all_jobs()[job](spark, shop).collect()}
        for job in ("source_column_profile", "dq_catalog_lengths")
    )
    assert profile["cst_firstname"] == (5, 1, 1, 3, " ", "bo")
    assert profile["sls_price"] == (6, 1, 0, 3, "5", "20")
    assert profile["prd_end_dt"] == (3, 3, 0, 0, None, None)
    assert (lengths["cst_lastname"], lengths["email"]) == ((50, 51, 1), (100, None, 0))


def test_percentiles_use_nearest_rank(spark, tmp_path):
    lines = [(*line()[:4], 20240101 + days, *line()[5:]) for days in range(1, 11)]
    source_dir = write_sources(
        tmp_path, {"crm_sales_details": lines, "crm_cust_info": [customer()]}
    )
    assert all_jobs()["report_shipping_times"](spark, source_dir).first()[-3:] == (
        5.5,
        5,
        9,
    )
