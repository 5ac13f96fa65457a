"""Small source tables with edge-case values, skewed so that one hot key holds a third of the rows.

All people, products and malformed files here are synthetic test data.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

ORDER_NUMBERS = [f"SO{n}" for n in range(90)] + [
    None,
    "",
    " ",
    " SO1",
    "SO2 ",
    "so3",
    "SO4\t",
]
PRODUCT_KEYS = [
    f"{prefix}-{n}" for prefix in ("KT-PN", "GD-TL", "ZZ-ZZ") for n in range(6)
]
MALFORMED_PRODUCT_KEYS = [None, "", " KT-PN-1", "KT-PN-2 ", "kt-pn-3", "KT"]
CUSTOMER_IDS = [*range(1, 50), 2**40, -5, None]
NAMES = [
    None,
    "",
    "  ",
    " mary-ANN ",
    "o'neil",
    "ÉLO  anne",
    "\tbo",
    "li\xa0wei",
    "иван",
    "x" * 60,
]
DATE_STRINGS = [
    *(None, "", "soon", "2021-02-30", "01/02/2020", "2020", "2021-7", " 2022-1-5 "),
    *(
        "2022-03-04T05:06",
        "2019-12-31 23:59:59",
        "1923-12-31",
        "1924-01-01",
        "1985-06-15",
    ),
    *("2025-04-01", "2025-04-02"),
]
EDGE_CASE_INT_DATES = [
    *(None, 0, -20230101, 2023, 20231, 20239901, 20230230, 20240229, 202301011),
    *(18991231, 19000101, 20500101, 20500102, 20991231),
]
SALESPERSON_IDS = ["R1", "R2", "R3", "R4", " R2", "r1", "R9", "", None]
DISCOUNT_IDS = ["D1", "D2", "D3", "D4", "D1 ", "d2", "D9", "", None]

SALES_HEADER = (
    "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,"
    "sls_sales,sls_quantity,sls_price"
)
SALES_LINE = "SO1,KT-PN-1,7,20230105,20230109,20230120,30,3,10"
FILES = {
    "a/source_crm/sales_details.csv": f"{SALES_HEADER}\n" + f"{SALES_LINE}\n" * 2500,
    "b/source_crm/SALES_DETAILS.csv": (
        f"\ufeff{SALES_HEADER.upper()}\r\n\r\n{SALES_LINE},surplus\r\nSO2,KT\r\n"
        ' SO3 ,,n/a, 20230101 ,99999999999,#ERR,"1,5",2.0,1e2'
    ),
    "c d/source_crm/sales_details.csv": ' SLS_PRICE ,note,sls_ord_num\n.5,"a,b",SO4\n,,\n',
    "50%+/source_crm/sales_details.csv": f"{SALES_HEADER}\n",
    "e/source_crm/sales_details.csv": "",
    "f/source_crm/sales_details.csv": "sls_ord_num, SLS_ORD_NUM\nSO5,SO6\n",
    "g/source_crm/sales_details.csv": "sls_ord_num,\nSO7,SO8\n",
    "source_erp/loc_info.csv": "cntry,cid\nÖstland,A007\n ,A008\n",
    "é/source_erp/types.csv": (
        "a.b,big,day,time,flag,nothing\n"
        "-1,3000000000,2024-02-29,2024-01-01,TRUE,\n+2,1,2023-01-01,2024-01-01T10:00:00,false,\n"
    ),
    "a/source_crm/nested/cust_info.csv": "cst_id\n1\n",
    "a/source_crm/cust_info.CSV": "cst_id\n1\n",
    "a/source_crm/cust_info.csv.tmp": "cst_id\n1\n",
    "a/source_payroll/staff.csv": "id\n1\n",
    "a/old_source_crm/cust_info.csv": "cst_id\n1\n",
}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every source table, keyed by table name."""
    rng = Random(seed)
    choice = rng.choice

    def choose_skewed(hot_key, other_keys):
        return hot_key if rng.random() < 1 / 3 else choice(other_keys)

    def make_arrival_time() -> datetime:
        """Draw from a few timestamps, to produce ties, on and around a year end and the cutoff."""
        base_time = choice(
            [datetime(2023, 1, 1), datetime(2024, 3, 10, 2, 30), datetime(2024, 7, 1)]
        )
        return base_time + timedelta(hours=choice([-73, -1, 0, 0, 72, 200]))

    def make_order_line() -> tuple:
        order_date = date(2022, 11, 1) + timedelta(days=rng.randrange(700))
        dates = (
            order_date + timedelta(days=choice(offsets))
            for offsets in ([0], [-1, 0, 3, 9, 70], [-2, 5, 14])
        )
        quantity = choice([1, 2, 3, 3, 0, -1, None])
        price = choice([5, 10, 10, 0, -5, None, 999999999])
        return (
            choose_skewed("SO0", ORDER_NUMBERS),
            choose_skewed(
                "KT-PN-0", [*PRODUCT_KEYS, *MALFORMED_PRODUCT_KEYS, "XX-XX-1"]
            ),
            choose_skewed(1, [*CUSTOMER_IDS, 777, 778]),
            *(
                choice([int(f"{day:%Y%m%d}")] * 5 + [choice(EDGE_CASE_INT_DATES)])
                for day in dates
            ),
            choice([10, 20, 30, 30, 7, 0, -30, None]),
            quantity,
            price,
            make_arrival_time(),
        )

    def make_customer() -> tuple:
        customer_codes = [None, "", " C1", "c2", *(f"C{n}" for n in range(150))]
        return (
            choose_skewed(60, CUSTOMER_IDS),
            choice(customer_codes),
            choice(NAMES),
            choice(NAMES),
            choice(["S", "M", " m", "", None]),
            choice(["F", "M", "f ", "", None, None]),
            choice(DATE_STRINGS),
            make_arrival_time(),
        )

    def make_product_version() -> tuple:
        dates = [None, *(date(2022, 1, 1) + timedelta(days=100 * n) for n in range(10))]
        return (
            choice([None, *range(60)]),
            choose_skewed("GD-TL-9", PRODUCT_KEYS + MALFORMED_PRODUCT_KEYS),
            choice([None, "", " Steel Pan", "garden hoe ", "Pan " * 20]),
            choice([None, 0, -3, 4, 12]),
            choice([None, "", "R ", "M ", "r", "S T"]),
            choice(dates),
            choice(dates),
        )

    def make_erp_customer_id() -> str | None:
        edge_case_ids = [
            None,
            "",
            "NONE",
            "A001 ",
            "A001X",
            "A" + "9" * 25,
            "A٣",
            "B-5",
            f"A{2**40}",
        ]
        return choose_skewed(
            "NAS00061", [*edge_case_ids, *(f"A{n:05}" for n in range(55))]
        )

    def generate_with_duplicates(make_row, count: int) -> list[tuple]:
        rows = [make_row() for _ in range(count)]
        return rows + rows[: count // 15]

    genders = [None, "", " ", "Male", " female", "F", "unstated"]
    countries = [None, "", " ", "Nordia", " Nordia ", "Sudia", "Östland"]
    return {
        "crm_sales_details": generate_with_duplicates(make_order_line, 600),
        "crm_cust_info": generate_with_duplicates(make_customer, 120),
        "crm_prd_info": generate_with_duplicates(make_product_version, 60),
        "erp_cust_info": generate_with_duplicates(
            lambda: (
                make_erp_customer_id(),
                choice(DATE_STRINGS),
                choice(genders),
                make_arrival_time(),
            ),
            105,
        ),
        "erp_loc_info": generate_with_duplicates(
            lambda: (make_erp_customer_id(), choice(countries), make_arrival_time()),
            150,
        ),
        "erp_px_cat_info": [
            ("KT_PN", "Kitchen", "Pans", "No"),
            (" KT_PN", "Kitchen ", " Pots", None),
            ("GD_TL", "Garden", None, "Yes "),
            ("UN_US", "Unused", "", "No"),
            (None, None, None, None),
        ],
        "marketing_salesperson": [
            ("R1", "Ann Example", "North", "ann@example.com"),
            ("R1", "Ann Example", "South", None),
            ("R2 ", " Bo Sample", "North", ""),
            ("R3", "n" * 120, None, " cy@example.com"),
            ("R4", None, "", None),
            ("R5", "Idle Person", "East", None),
            (None, "Nobody", "West", None),
        ],
        "marketing_discount_info": [
            ("D1", "Spring", 10, "true"),
            ("D1", "Spring", 10, " N "),
            (" D2", None, 101, "maybe"),
            ("D3", "d" * 120, None, "1"),
            ("D4", "", 100, ""),
            ("D5", 'Unused, "so\nfar"', 0, "YES"),
            (None, None, -1, None),
        ],
        "marketing_salesperson_sales": generate_with_duplicates(
            lambda: (
                choose_skewed("R1", SALESPERSON_IDS),
                choose_skewed("SO5", [*ORDER_NUMBERS, "SO99"]),
                make_arrival_time(),
            ),
            150,
        )
        + [("R2", "SO0", datetime(2024, 7, 1)), ("R3", "SO0", datetime(2024, 7, 1))],
        "marketing_sales_discount": generate_with_duplicates(
            lambda: (
                choice(DISCOUNT_IDS),
                choose_skewed("SO6", [*ORDER_NUMBERS, "SO99"]),
                make_arrival_time(),
            ),
            75,
        ),
        "landing_files": [
            (path, content, make_arrival_time()) for path, content in FILES.items()
        ],
        "crm_cust_deletions": generate_with_duplicates(
            lambda: (choose_skewed(7, [*CUSTOMER_IDS, 777]), make_arrival_time()), 45
        )
        + [(1, datetime(2025, 1, 1))],
        "crm_sales_cancellations": generate_with_duplicates(
            lambda: (
                choose_skewed("SO0", ORDER_NUMBERS),
                choice(PRODUCT_KEYS + MALFORMED_PRODUCT_KEYS * 2),
                make_arrival_time(),
            ),
            150,
        )
        + [("SO7 ", None, datetime(2025, 2, 1))],
    }
