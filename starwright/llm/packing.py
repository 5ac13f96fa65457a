"""Pack tokenized documents into training sequences, splitting only those that are too long."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    reduce,
    sort_array,
    struct,
    when,
)

from starwright.llm.packing_plan import SlotRange, plan_slots
from starwright.llm.tasks import map_texts, sizes_to_offsets, text_or_empty, to_binary
from starwright.llm.tokenizing import Vocabulary
from starwright.operators.numbering import add_row_number
from starwright.sources.scratch import materialize
from starwright.sources.shipping import ship_library

DEFAULT_SEQUENCE_LENGTH = 4096


def chunk_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize documents (``doc_id``, ``text``) into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (offset in the document),
    ``length`` and ``ids`` (four little-endian bytes per token id). Null text is treated as empty
    and yields only the end-of-document token. Each row is a separate document, even if its id is
    null or duplicated.
    """

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids, doc_offsets = vocabulary.encode(batch["text"])
        chunk_counts = -(-np.diff(doc_offsets) // capacity)
        doc_indices = np.arange(len(batch)).repeat(chunk_counts)
        chunk_indices = (
            np.arange(len(doc_indices)) - sizes_to_offsets(chunk_counts)[doc_indices]
        )
        chunk_offsets = np.append(
            doc_offsets[doc_indices] + chunk_indices * capacity, len(token_ids)
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * capacity,
                "length": np.diff(chunk_offsets),
                "ids": to_binary(token_ids, chunk_offsets),
            }
        )

    texts = documents.select(col("doc_id").cast("bigint"), text_or_empty())
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_texts(texts, chunk_batch, schema)


def pack_chunks(
    chunks: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH, max_depth: int = 4
) -> DataFrame:
    """Assign each chunk (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset``.

    Sequences are numbered from 0 and filled contiguously. Only the length histogram is collected
    to the driver; each chunk's slot is looked up by its rank in a distributed sort. Other columns
    are preserved. Raises ``ValueError`` if any length is not between 1 and ``capacity``.
    """
    materialized = materialize(chunks.drop("sequence_id", "offset"))
    slots = np.array(
        sorted(
            plan_slots(_compute_length_histogram(materialized, capacity), max_depth)
        ),
        np.int64,
    )
    spark = chunks.sparkSession
    broadcast_plan = spark.sparkContext.broadcast(
        SlotRange(*slots.reshape(-1, len(SlotRange._fields)).T)
    )
    ship_library(spark)

    @arrow_udf("sequence_id bigint, offset bigint")
    def assign_slots(ranks: pa.Array) -> pa.Array:
        plan = broadcast_plan.value
        first_ranks = sizes_to_offsets(plan.count)
        range_index = first_ranks.searchsorted(ranks.to_numpy(), side="right") - 1
        sequence_index, slot_index = np.divmod(
            ranks.to_numpy() - first_ranks[range_index], plan.per_sequence[range_index]
        )
        assignments = (
            plan.first_sequence[range_index] + sequence_index,
            plan.offset[range_index] + slot_index * plan.length[range_index],
        )
        return pa.StructArray.from_arrays(assignments, ["sequence_id", "offset"])

    rows = materialized.select(struct("*").alias("row"))
    ranked = add_row_number(
        rows, ["row.length", "row.doc_id", "row.piece"], "rank", first=0
    )
    return ranked.select("row", assign_slots("rank").alias("place")).select(
        "row.*", "place.*"
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks into rows of ``sequence_id``, ``doc_ids``, ``lengths``, ``ids``."""
    members = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    sequences = packed_chunks.groupBy("sequence_id").agg(members.alias("members"))
    return sequences.select(
        "sequence_id",
        col("members.doc_id").alias("doc_ids"),
        col("members.length").alias("lengths"),
        reduce("members.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias("ids"),
    )


def _compute_length_histogram(chunks: DataFrame, capacity: int) -> np.ndarray:
    length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    counts = dict(chunks.groupBy(length).count().collect())
    if 0 in counts:
        raise ValueError(f"{counts[0]} pieces don't have a length from 1 to {capacity}")
    return np.array([counts.get(length, 0) for length in range(capacity + 1)])
