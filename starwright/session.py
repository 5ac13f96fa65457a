"""SparkSession setup and helpers shared by the CLI and the tests."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Use a shuffled hash join for dimension partitions this small, to avoid sorting the fact table.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load reuses a few hundred plan fragments; these two settings let each compile only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

HEADER_LOGGER = "org.apache.spark.sql.catalyst.csv.CSVHeaderChecker"

MAX_CONCURRENT_JOBS = 12


def build_session(
    app_name: str = "starwright",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Master and resources are left to ``spark-submit`` unless given."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    # Source files are deliberately read by position, so suppress Spark's per-file header warning.
    spark._jvm.org.apache.logging.log4j.core.config.Configurator.setLevel(
        HEADER_LOGGER, "ERROR"
    )
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply runtime settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def job_description(spark: SparkSession, description: str) -> Iterator[None]:
    """Set the description of Spark jobs started inside a ``with`` block."""
    previous_description = spark.sparkContext.getLocalProperty("spark.job.description")
    spark.sparkContext.setJobDescription(description)
    try:
        yield
    finally:
        spark.sparkContext.setJobDescription(previous_description)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``job`` for each item concurrently, so small tables don't queue behind large ones.

    Waits for all jobs before returning or raising; the first failure in item order is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
