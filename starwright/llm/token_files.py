"""Write and read a tokenised corpus as range-coded blocks.

A block holds whole documents in ascending id order and can be validated and decoded independently.
All integers are little-endian:

    header   "SWT1", document count (4 bytes), alphabet size (4), index size in bytes (4),
             CRC-32 of the token ids (4)
    index    zlib-compressed 8-byte integers: delta-encoded document ids, document lengths,
             delta-encoded distinct token ids, digits per lane
    digits   range coder output, 4 bytes each
    trailer  CRC-32 of all the above (4)

Blocks are stored in order in uncompressed Parquet files, one file per id range. This lets Spark's
commit protocol exclude the output of failed or retried tasks on any file system.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from starwright.llm import range_coder
from starwright.llm.tasks import (
    Batches,
    map_batches,
    sizes_to_offsets,
    text_or_empty,
    split_text_batches,
    to_binary,
)
from starwright.llm.tokenizing import TOKEN_ID_DTYPE, Vocabulary

_MAGIC = b"SWT1"
_HEADER = struct.Struct("<4sIIII")
_TRAILER = struct.Struct("<I")

# The model is reset for each block, so smaller blocks compress worse and take longer overall.
_BLOCK_TEXT_BYTES = 4 << 20

_BLOCK_SCHEMA = "shard int, start_in_shard bigint, n_tokens bigint, first_doc_id bigint, block binary"

# Blocks are large and incompressible. Small row groups let Spark split a file across tasks.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.column.statistics.enabled#block": "false",
}


class CorruptBlockError(ValueError):
    """Raised when a stored block fails an integrity check."""


class TokenBlock(NamedTuple):
    """A batch of documents: their ids, lengths in tokens and concatenated token ids."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialise the block to its storage format."""
        is_present = np.bincount(self.ids) > 0
        alphabet = np.flatnonzero(is_present)
        if len(alphabet) > range_coder.MAX_ALPHABET:
            raise ValueError(f"a block can't hold {len(alphabet)} distinct token ids")
        ranks = np.cumsum(is_present, dtype=np.int32) - 1
        digits, lane_sizes = range_coder.encode(ranks.take(self.ids), len(alphabet))
        doc_id_deltas = np.diff(self.doc_ids, prepend=0)
        alphabet_deltas = np.diff(alphabet, prepend=0)
        index_values = np.concatenate(
            [doc_id_deltas, self.lengths, alphabet_deltas, lane_sizes], dtype="<i8"
        )
        index = zlib.compress(index_values, level=3)
        sizes = len(self.doc_ids), len(alphabet), len(index)
        body = (
            _HEADER.pack(_MAGIC, *sizes, zlib.crc32(self.ids))
            + index
            + digits.tobytes()
        )
        return body + _TRAILER.pack(zlib.crc32(body))

    @classmethod
    def from_bytes(cls, data: bytes) -> TokenBlock:
        """Deserialise a block, raising ``CorruptBlockError`` if either checksum does not match."""
        body = data[: -_TRAILER.size]
        trailer = data[-_TRAILER.size :]
        if not body.startswith(_MAGIC) or trailer != _TRAILER.pack(zlib.crc32(body)):
            raise CorruptBlockError(
                "the bytes of a token block don't match their checksum"
            )
        _, num_docs, alphabet_size, index_bytes, checksum = _HEADER.unpack_from(body)
        index_end = _HEADER.size + index_bytes
        index_values = np.frombuffer(
            zlib.decompress(body[_HEADER.size : index_end]), "<i8"
        )
        sections = np.split(
            index_values, np.cumsum([num_docs, num_docs, alphabet_size])
        )
        doc_id_deltas, lengths, alphabet_deltas, lane_sizes = sections
        digits = np.frombuffer(body, "<u4", offset=index_end)
        ranks = range_coder.decode(
            digits, lane_sizes, int(lengths.sum()), alphabet_size
        )
        ids = np.cumsum(alphabet_deltas).astype(TOKEN_ID_DTYPE).take(ranks)
        if zlib.crc32(ids) != checksum:
            raise CorruptBlockError(
                "the decoded ids of a token block don't match their checksum"
            )
        return cls(np.cumsum(doc_id_deltas), lengths, ids)


def write_token_files(documents: DataFrame, vocabulary: Vocabulary, path: str) -> None:
    """Tokenise documents (``doc_id``, ``text``) and write them to a new directory, sorted by id.

    Null text is treated as empty and stored as just the end-of-document token. Rows with duplicate
    ids are all written, ordered deterministically by text hash. Rows with a null id are dropped.
    """

    def encode_shard(batches: Batches) -> Batches:
        shard, start = TaskContext.get().partitionId(), 0
        for batch in split_text_batches(batches, size=_BLOCK_TEXT_BYTES):
            ids, offsets = vocabulary.encode(batch["text"])
            block = TokenBlock(batch["doc_id"].to_numpy(), np.diff(offsets), ids)
            yield pa.record_batch(
                {
                    "shard": pa.array([shard], pa.int32()),
                    "start_in_shard": [start],
                    "n_tokens": [len(ids)],
                    "first_doc_id": block.doc_ids[:1],
                    "block": [block.to_bytes()],
                }
            )
            start += len(ids)

    texts = documents.select(col("doc_id").cast("bigint"), text_or_empty()).dropna()
    sorted_texts = texts.orderBy("doc_id", xxhash64("text"))
    map_batches(sorted_texts, encode_shard, _BLOCK_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is binary, with four little-endian bytes per token id. A corrupt block fails the job.
    """
    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(path)
    # There is one shard per write task. Sizing them reads only token counts, not block data.
    shard_sizes = dict(sorted(blocks.groupBy("shard").agg(F.sum("n_tokens")).collect()))
    shard_starts = dict(
        zip(shard_sizes, accumulate(shard_sizes.values(), initial=0), strict=False)
    )

    def decode_blocks(batches: Batches) -> Batches:
        for shard, start_in_shard, data in _iter_rows(batches):
            block = TokenBlock.from_bytes(data)
            offsets = sizes_to_offsets(block.lengths)
            yield pa.record_batch(
                {
                    "doc_id": block.doc_ids,
                    "start": shard_starts[shard] + start_in_shard + offsets[:-1],
                    "n_tokens": block.lengths,
                    "ids": to_binary(block.ids, offsets),
                }
            )

    encoded_blocks = blocks.select("shard", "start_in_shard", "block")
    return map_batches(
        encoded_blocks,
        decode_blocks,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _iter_rows(batches: Batches) -> Iterator[list]:
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            yield [value.as_py() for value in row]
