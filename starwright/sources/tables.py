"""Declared schemas and readers for the CRM, ERP and marketing source tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from starwright.functions.dates import text_date, to_utc_ntz
from starwright.functions.numbers import parse_finite_double, parse_integer
from starwright.operators.frames import normalize_columns
from starwright.sources import files
from starwright.sources.lake import BRONZE, INGEST_TIME, LOAD_ID

Tables = Mapping[str, DataFrame]

SOURCE_SYSTEMS = ("crm", "erp", "marketing")

# Columns of each source table, in source order. Tables are named SYSTEM_NAME.
SOURCE_COLUMNS = {
    "crm_cust_info": {
        "cst_id": "bigint",
        "cst_key": "string",
        "cst_firstname": "string",
        "cst_lastname": "string",
        "cst_marital_status": "string",
        "cst_gndr": "string",
        "cst_create_date": "string",
    },
    "crm_prd_info": {
        "prd_id": "bigint",
        "prd_key": "string",
        "prd_nm": "string",
        "prd_cost": "int",
        "prd_line": "string",
        "prd_start_dt": "date",
        "prd_end_dt": "date",
    },
    "crm_sales_details": {
        "sls_ord_num": "string",
        "sls_prd_key": "string",
        "sls_cust_id": "bigint",
        "sls_order_dt": "int",
        "sls_ship_dt": "int",
        "sls_due_dt": "int",
        "sls_sales": "int",
        "sls_quantity": "int",
        "sls_price": "int",
    },
    "erp_cust_info": {"cid": "string", "bdate": "string", "gen": "string"},
    "erp_loc_info": {"cid": "string", "cntry": "string"},
    "erp_px_cat_info": {
        "id": "string",
        "cat": "string",
        "subcat": "string",
        "maintenance": "string",
    },
    "marketing_salesperson": {
        "salesperson_id": "string",
        "name": "string",
        "region": "string",
        "email": "string",
    },
    "marketing_discount_info": {
        "discount_id": "string",
        "description": "string",
        "percent": "int",
        "active": "string",
    },
    "marketing_salesperson_sales": {
        "salesperson_id": "string",
        "sls_ord_num": "string",
    },
    "marketing_sales_discount": {"discount_id": "string", "sls_ord_num": "string"},
}

# Tombstones for deleted customers and cancelled order lines. A cancellation without a product key
# applies to the whole order.
DELETIONS = "crm_cust_deletions"
CANCELLATIONS = "crm_sales_cancellations"
TOMBSTONE_COLUMNS = {
    DELETIONS: {"cst_id": "bigint"},
    CANCELLATIONS: {"sls_ord_num": "string", "sls_prd_key": "string"},
}

# Unparsed files from the landing zone, one per row.
LANDING_TABLE = "landing_files"
LANDING_COLUMNS = {"file_path": "string", "content": "string"}

# Timestamp at which a row arrived in the lake. Full snapshot tables don't have this column.
ARRIVED_AT = "arrived_at"
FULL_SNAPSHOT_TABLES = (
    "crm_prd_info",
    "erp_px_cat_info",
    "marketing_salesperson",
    "marketing_discount_info",
)

# Amounts and percentages are integers in the typed tables, but may be fractional in an extract.
FRACTIONAL_COLUMNS = ("prd_cost", "sls_sales", "sls_price", "percent")


class MissingSourceError(LookupError):
    """Raised when a required source table or column is missing."""


def declared_columns(table: str, fractional: bool = False) -> dict[str, str]:
    """Return an input table's column types. ``fractional`` widens amounts and rates to double."""
    columns = {**SOURCE_COLUMNS, **TOMBSTONE_COLUMNS, LANDING_TABLE: LANDING_COLUMNS}[
        table
    ]
    widened = FRACTIONAL_COLUMNS if fractional else ()
    return {
        name: "double" if name in widened else dtype for name, dtype in columns.items()
    }


def declared_schema(table: str, fractional: bool = False) -> str:
    """Return ``declared_columns`` as a DDL string, plus ``arrived_at`` if the table has it."""
    columns = declared_columns(table, fractional)
    if table not in FULL_SNAPSHOT_TABLES:
        columns[ARRIVED_AT] = "timestamp_ntz"
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


class SourceTables(Mapping[str, DataFrame]):
    """A mapping of the typed, uncleaned source tables in a directory.

    The directory either contains each table as ``NAME.parquet`` or is a lake with a Bronze layer,
    so every job can run on both typed Parquet inputs and ingested CSV extracts.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._is_lake = files.exists(spark, f"{self.folder}/{BRONZE}")

    def path(self, table: str) -> str:
        """Return the table's storage path."""
        if self._in_bronze(table):
            return f"{self.folder}/{BRONZE}/{table.replace('_', '/', 1)}"
        return f"{self.folder}/{table}.parquet"

    def only(self, *tables: str) -> Tables:
        """Return a mapping of only the named tables."""
        return {table: self[table] for table in tables}

    def verified(self, table: str) -> DataFrame:
        """Read and conform a table. Raise ``MissingSourceError`` if it or a column is missing."""
        path = self.path(table)
        if not files.exists(self.spark, path):
            raise MissingSourceError(f"table {table} is missing: {path}")
        raw_df = self.spark.read.parquet(path)
        if LOAD_ID in raw_df.columns:
            # The schema of an incremental table may differ between loads.
            raw_df = self.spark.read.parquet(path, mergeSchema=True)
        return conform_to_schema(normalize_columns(raw_df), table)

    def _in_bronze(self, table: str) -> bool:
        return self._is_lake and table != LANDING_TABLE

    def __getitem__(self, table: str) -> DataFrame:
        if self._in_bronze(table):
            return self.verified(table)
        return self.spark.read.schema(declared_schema(table)).parquet(self.path(table))

    def __iter__(self) -> Iterator[str]:
        return iter(SOURCE_COLUMNS)

    def __len__(self) -> int:
        return len(SOURCE_COLUMNS)


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast the table's source columns, whether typed or string, to their declared types.

    Missing columns raise ``MissingSourceError``, and unparseable values become null. Extra columns
    are dropped, except for ``arrived_at``, which falls back to the ingestion timestamp.
    """
    actual_types = dict(df.dtypes)
    declared_types = declared_columns(table)
    missing = [name for name in declared_types if name not in actual_types]
    if missing:
        raise MissingSourceError(f"{table} lacks the columns {', '.join(missing)}")
    columns = [
        name if actual_types[name] == dtype else _cast_column(name, dtype).alias(name)
        for name, dtype in declared_types.items()
    ]
    if ARRIVED_AT in actual_types:
        columns.append(col(ARRIVED_AT).try_cast("timestamp_ntz").alias(ARRIVED_AT))
    elif INGEST_TIME in actual_types and table not in FULL_SNAPSHOT_TABLES:
        columns.append(to_utc_ntz(INGEST_TIME).alias(ARRIVED_AT))
    return df.select(columns)


def _cast_column(name: str, dtype: str) -> Column:
    text = col(name).cast("string")
    if name in FRACTIONAL_COLUMNS:
        return parse_finite_double(text)
    if dtype == "date":
        return text_date(text)
    return text if dtype == "string" else parse_integer(text, dtype)
