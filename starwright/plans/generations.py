"""Validate that a stored fact table's surrogate keys are consistent with the stored dimensions.

Reloading a single table of a star schema can reassign surrogate keys. The fact's foreign keys may
then still resolve, but to the wrong rows. To detect this, each fact is stored with checksums of the
dimension keys it was built from, and validation fails if the dimensions no longer match them.
"""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from starwright.operators.frames import union_by_name
from starwright.sources import files
from starwright.sources.lake import Lake
from starwright.sources.tables import Tables

FACT = "fact_sales"
KEY_FINGERPRINT_FILE = "_KEYS.json"


class StarKeyMismatchError(RuntimeError):
    """The fact table's surrogate keys don't match those of the stored dimensions."""


def write_key_fingerprints(lake: Lake, layer: str, key_lookups: Tables) -> None:
    """Store a checksum of each dimension's keys alongside the newly written fact table.

    Temporary lakes are skipped: their tables come from a single job, so the keys can't diverge.
    """
    if not lake.temporary:
        key_columns = {name: df.columns for name, df in key_lookups.items()}
        fingerprints = {"columns": key_columns, "checksums": checksums(key_lookups)}
        files.write_record(
            lake.spark, f"{lake.path(layer, FACT)}/{KEY_FINGERPRINT_FILE}", fingerprints
        )


def verify_star_keys(lake: Lake, layer: str, star: Tables) -> None:
    """Raise ``StarKeyMismatchError`` if a dimension's keys don't match the stored fingerprint."""
    if fingerprints := files.read_record(
        lake.spark, f"{lake.path(layer, FACT)}/{KEY_FINGERPRINT_FILE}"
    ):
        actual = checksums(
            {
                name: star[name].select(columns)
                for name, columns in fingerprints["columns"].items()
            }
        )
        if mismatched := sorted(
            name for name in actual if actual[name] != fingerprints["checksums"][name]
        ):
            raise StarKeyMismatchError(
                f"{layer}/{FACT} wasn't built from the stored {', '.join(mismatched)}; "
                f"load the whole {layer} layer again"
            )


def checksums(tables: Tables) -> dict[str, str | None]:
    """Return an order-independent checksum of each table's rows."""
    checksum = (
        F.sum(xxhash64("*").cast("decimal(28,0)")).cast("string").alias("checksum")
    )
    return dict(
        union_by_name(
            tables[t].agg(lit(t).alias("table"), checksum) for t in tables
        ).collect()
    )
