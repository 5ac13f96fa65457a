"""The end-to-end load, from the source systems' CSV extracts to the published star schema."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starwright.functions.numbers import parse_finite_double
from starwright.operators.frames import union_by_name
from starwright.plans.bronze import load_bronze
from starwright.plans.catalog import CATALOG, load_catalog
from starwright.plans.gold import load_gold, read_star
from starwright.plans.publish import publish_star
from starwright.plans.silver import BRONZE_INPUTS, load_silver, read_bronze, read_silver
from starwright.quality.checks import enforce
from starwright.quality.suites import CheckedTables, silver_checks, star_checks
from starwright.session import job_description
from starwright.sources.csv_folder import CsvFolder
from starwright.sources.database import DatabaseSettings
from starwright.sources.lake import BRONZE, GOLD, SILVER, Lake
from starwright.sources.tables import (
    MissingSourceError,
    SourceTables,
    Tables,
    conform_to_schema,
)

log = logging.getLogger(__name__)

LAYERS = (BRONZE, SILVER, GOLD)

# The sales amount column of each layer's order-line table.
AMOUNT_COLUMNS = {
    "crm_sales_details": "sls_sales",
    "sales": "sales_amount",
    "fact_sales": "sales_amount",
}


@dataclass(frozen=True)
class LoadSettings:
    """Input, output and validation settings for a warehouse load.

    input_dir: contains ``source_crm``, ``source_erp`` and ``source_marketing``, in which each
        extract ``NAME.csv`` is a file or a directory of part files. Only required for Bronze.
    lake_dir: the lake to write to; if unset, the tables last only as long as the application.
    app_name: the name of the load in logs and Spark job descriptions.
    layers: the layers to overwrite, which may include ``catalog``. Others are used as stored.
    star: the star schema to validate and publish, ``gold`` or ``catalog``.
    publish_to: the target database for the star schema; None disables publishing.
    enforce_checks: raise ``QualityError`` before overwriting Silver, or before publishing the
        star schema, if any of that layer's checks fails.
    multi_line: allow line breaks in quoted fields, in all tables or only the named ones.
    infer_types: store Bronze columns as the narrowest compatible type instead of as strings.
    """

    input_dir: str | None
    lake_dir: str | None = None
    app_name: str = "starwright"
    layers: Collection[str] = LAYERS
    star: str = GOLD
    publish_to: DatabaseSettings | None = None
    enforce_checks: bool = False
    multi_line: bool | Collection[str] = False
    infer_types: bool = False


def load_warehouse(spark: SparkSession, settings: LoadSettings) -> DataFrame:
    """Rebuild Bronze, Silver and Gold in order, each from the previous stored layer, and publish.

    Returns the row count of every table that was stored or published, and the total sales amount of
    those that hold order lines.
    """
    lake = Lake(spark, settings.lake_dir)
    stored: dict[str, Tables] = {}
    with job_description(spark, settings.app_name):
        log.info("%s is loading %s", settings.app_name, lake.root)
        if BRONZE in settings.layers:
            stored[BRONZE] = _load_extracts(lake, settings)
        if SILVER in settings.layers:
            inputs = _silver_inputs(lake, stored.get(BRONZE))
            if settings.enforce_checks:
                enforce(silver_checks(date.today()), CheckedTables(inputs))
            stored[SILVER] = load_silver(inputs, lake)
        if GOLD in settings.layers:
            stored[GOLD] = load_gold(stored.get(SILVER) or read_silver(lake), lake)
        if CATALOG in settings.layers:
            stored[CATALOG] = load_catalog(SourceTables(spark, lake.root), lake)

        if settings.star not in stored and (settings.publish_to or not stored):
            stored[settings.star] = read_star(lake, settings.star)
        if settings.enforce_checks and settings.star in stored:
            enforce(star_checks(settings.star), stored[settings.star])
        if settings.publish_to is None:
            log.info("Publishing is off")
        else:
            publish_star(spark, stored[settings.star], settings.publish_to)

    return union_by_name(
        _table_totals(layer, name, df)
        for layer, tables in stored.items()
        for name, df in tables.items()
    )


def _load_extracts(lake: Lake, settings: LoadSettings) -> Tables:
    if not settings.input_dir:
        raise MissingSourceError("Bronze can't be loaded without an input folder")
    extracts = CsvFolder(
        lake.spark, settings.input_dir, multipart=True, multi_line=settings.multi_line
    )
    tables = load_bronze(extracts, lake, settings.infer_types)
    return {f"{table.system}_{table.name}": df for table, df in tables.items()}


def _silver_inputs(lake: Lake, loaded_bronze: Tables | None) -> Tables:
    """Return the Bronze inputs for Silver.

    If this run loaded Bronze, only its tables are used, so stale data can't mask a missing extract.
    """
    if loaded_bronze is None:
        return read_bronze(SourceTables(lake.spark, lake.root))
    if missing := [table for table in BRONZE_INPUTS if table not in loaded_bronze]:
        raise MissingSourceError(f"there is no usable extract for {', '.join(missing)}")
    return {
        table: conform_to_schema(loaded_bronze[table], table) for table in BRONZE_INPUTS
    }


def _table_totals(layer: str, table: str, df: DataFrame) -> DataFrame:
    amount = col(AMOUNT_COLUMNS[table]) if table in AMOUNT_COLUMNS else lit(None)
    amount = (
        parse_finite_double(amount.cast("string"))
        if layer == BRONZE
        else amount.cast("double")
    )
    return df.agg(
        lit(layer).alias("layer"),
        lit(table).alias("table_name"),
        count("*").alias("row_count"),
        F.sum(amount).alias("amount_total"),
    )
