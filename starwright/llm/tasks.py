"""Run NumPy and Arrow code inside Spark tasks on batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

from starwright.sources.shipping import ship_library

Batches = Iterator[pa.RecordBatch]
Result = TypeVar("Result")

# Bytes of text a task processes at once. Intermediate arrays are tens of times larger.
TEXT_BATCH_BYTES = 2 << 20

# Size of the Arrow batches Spark sends to Python. Several copies live outside the executor heap.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors and cap the Arrow batch size unless already configured."""
    ship_library(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def text_or_empty(name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with the empty string."""
    return coalesce(make_valid_utf8(name), lit("")).alias(name)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``func`` with ``mapInArrow``, preparing workers first and releasing memory afterwards."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(lambda batches: iter_and_release_memory(func(batches)), schema)


def iter_and_release_memory(results: Iterable[Result]) -> Iterator[Result]:
    """Yield a task's results, then release pooled memory that the idle worker would retain."""
    yield from results
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to batches containing about ``TEXT_BATCH_BYTES`` of ``text`` each."""
    return map_batches(
        df, lambda batches: map(func, split_text_batches(batches)), schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    output_columns: Sequence[str],
) -> DataFrame:
    """Group by integer ``keys`` and apply ``func``, which returns one array per bigint column.

    The caller must bound the group sizes. Unlike ``applyInArrow``, this sends many groups to
    Python per batch, which matters when most groups have only two or three rows.
    """

    def process_partition(batches: Batches) -> Batches:
        for groups in _iter_complete_groups(batches, keys):
            results = zip(*map(func, groups), strict=True)
            yield pa.record_batch(
                [np.concatenate(r, dtype=np.int64) for r in results], output_columns
            )

    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys)
    return map_batches(
        sorted_df,
        process_partition,
        ", ".join(f"{name} bigint" for name in output_columns),
    )


def _iter_complete_groups(
    batches: Batches, keys: Sequence[str]
) -> Iterator[list[pa.RecordBatch]]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        bounds = find_group_ranges(*(rows[key].to_numpy() for key in keys))
        groups = [rows[start:end] for start, end in bounds]
        pending = groups[-1:]
        if groups[:-1]:
            yield groups[:-1]
    if pending:
        yield pending


def split_text_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    size: int = TEXT_BATCH_BYTES,
) -> Batches:
    """Split batches into chunks of up to about ``size`` bytes. A longer text is never split."""
    for batch in batches:
        for start, end in split_ranges_by_size(
            pc.binary_length(batch[column]).to_numpy(), size
        ):
            yield batch[start:end]


def split_ranges_by_size(sizes: np.ndarray, target_size: int) -> list[tuple[int, int]]:
    """Split items into consecutive ``(start, end)`` ranges by cumulative size.

    Each range's total size, excluding its last item, is below ``target_size``.
    """
    return find_group_ranges(sizes_to_offsets(sizes)[:-1] // target_size)


def find_group_ranges(*columns: np.ndarray) -> list[tuple[int, int]]:
    """Return ``(start, end)`` for each run of consecutive rows that are equal in all columns."""
    num_rows = len(columns[0])
    changes = np.flatnonzero(
        np.any([values[1:] != values[:-1] for values in columns], axis=0)
    )
    return list(pairwise([0, *(changes + 1).tolist(), num_rows])) if num_rows else []


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column whose rows are the slices of ``values`` between ``offsets``."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    column: pa.Array, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary column without nulls. Inverse of ``to_binary``."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data_buffer[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize
