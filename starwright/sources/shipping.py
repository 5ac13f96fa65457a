"""Distribute this package to executors so tasks can import it without it being installed."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from starwright.sources import files
from starwright.sources.scratch import create_scratch_folder

_PACKAGE_ROOT = Path(__file__).parent.parent

_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the package's modules and ship them to the executors, once per application."""
    with _ship_lock:
        if spark.sparkContext.applicationId in _shipped_app_ids:
            return
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for path in _PACKAGE_ROOT.rglob("*.py"):
                zip_file.writestr(
                    path.relative_to(_PACKAGE_ROOT.parent).as_posix(), path.read_bytes()
                )
        archive_path = (
            f"{create_scratch_folder(spark)}/{_PACKAGE_ROOT.name}-modules.zip"
        )
        files.write_bytes(spark, archive_path, archive.getvalue())
        spark.sparkContext.addPyFile(archive_path)
        _shipped_app_ids.add(spark.sparkContext.applicationId)
