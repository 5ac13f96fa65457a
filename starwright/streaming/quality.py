"""Monitor the data quality of incoming order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from starwright.functions import any_of
from starwright.quality.suites import (
    SALES_DATE_ORDER,
    SALES_DATE_RANGE,
    SALES_DATES,
    SALES_MEASURES,
    prepare_for_checks,
)
from starwright.session import session_settings
from starwright.sources.lake import GOLD, Lake
from starwright.sources.tables import ARRIVED_AT, SourceTables
from starwright.sources.versioned import VersionedTable
from starwright.streaming.running import backfill, start

MONITOR_TABLE = "report_quality_daily"

# State is one row per day and tasks pre-aggregate before the shuffle, so a few state stores suffice.
STATE_PARTITIONS = 4


def daily_violations(lines_df: DataFrame) -> DataFrame:
    """Per arrival date, count the raw lines failing each check and compute the share failing any."""
    not_null_flags = {f"{name}_given": col(name).isNotNull() for name in SALES_DATES}
    parse_failures = (col(f"{name}_given") & col(name).isNull() for name in SALES_DATES)
    violation_flags = {
        "unreadable_dates": any_of(parse_failures),
        "range_violations": SALES_DATE_RANGE.broken(),
        "order_violations": SALES_DATE_ORDER.broken(),
        "measure_violations": SALES_MEASURES.broken(),
    }
    return (
        prepare_for_checks(lines_df.withColumns(not_null_flags))
        .withColumns(violation_flags)
        .groupBy(col(ARRIVED_AT).cast("date").alias("arrival_date"))
        .agg(
            count("*").alias("line_count"),
            *(count_if(name).alias(name) for name in violation_flags),
            (count_if(any_of(map(col, violation_flags))) / count("*")).alias(
                "bad_share"
            ),
        )
    )


def start_quality_monitor(
    lines_df: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Start updating Gold ``report_quality_daily``. With no watermark, late rows always count."""
    table = VersionedTable(lake, GOLD, MONITOR_TABLE)
    writer = (
        daily_violations(lines_df)
        .writeStream.outputMode("complete")
        .foreachBatch(lambda daily_df, _: table.replace(daily_df))
    )
    with session_settings(
        lake.spark, {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)}
    ):
        return start(writer, lake, MONITOR_TABLE, interval)


def stream_quality_monitor(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Backfill the order lines and count data quality violations per arrival date.

    A rise in ``bad_share`` shows when a source started sending invalid lines.
    """
    lake = Lake(spark, lake_dir)
    sources = SourceTables(spark, source_dir).only("crm_sales_details")
    backfill(lake, sources, lambda lines_df: start_quality_monitor(lines_df, lake))
    return VersionedTable(lake, GOLD, MONITOR_TABLE).read()
