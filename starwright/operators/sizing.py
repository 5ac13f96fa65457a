"""Scale the partition count with input size to keep tasks small and avoid spills."""

from __future__ import annotations

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from starwright.operators.skew import input_bytes, shuffle_partitions
from starwright.session import session_settings

# Spark sizes tasks in compressed bytes. Narrow rows grow 10-20x when sorted or hashed, so these
# sizes correspond to a few hundred megabytes of memory.
STORED_BYTES_PER_PARTITION = 8 << 20
TASK_BYTES = 16 << 20

_SCAN_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
_SHUFFLE_BYTES_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def scaled_partition_sizes(
    rows: DataFrame, growth_factor: int = 1
) -> AbstractContextManager[None]:
    """Return a context manager that sizes partitions for ``growth_factor`` times the input.

    Settings that already give smaller partitions are kept. The overrides are session-wide, so put
    the ``with`` block around ``run_concurrently``, not inside it.
    """
    spark = rows.sparkSession
    required_partitions = math.ceil(
        input_bytes(rows) * growth_factor / STORED_BYTES_PER_PARTITION
    )
    # Spark reports a huge default for inputs of unknown size, so ignore implausible estimates.
    num_partitions = max(
        shuffle_partitions(rows),
        required_partitions if required_partitions < 1 << 24 else 0,
    )
    settings = {"spark.sql.shuffle.partitions": str(num_partitions)}
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for conf_key, max_bytes in {
        _SCAN_BYTES_CONF: TASK_BYTES,
        _SHUFFLE_BYTES_CONF: TASK_BYTES // growth_factor,
    }.items():
        settings[conf_key] = str(
            min(parse_bytes(spark.conf.get(conf_key, str(max_bytes))), max_bytes)
        )
    return session_settings(spark, settings)
