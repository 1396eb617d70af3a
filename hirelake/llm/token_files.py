"""Token files: the ids of a corpus in document order, each id in as few bits as the vocabulary needs.

A token file is a Parquet dataset of blocks, so Spark's writers commit it as a whole, on any
store, and lost tasks are repeated safely. A block holds whole documents: their ids packed
end to end at a fixed width, and the offset of each document. Because the width is fixed, any
stretch of ids can be read without those before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.llm.tokens import encoder

#: A block takes no further document once it has so many ids.
BLOCK_IDS = 2**16

BLOCK_SCHEMA = (
    "part int, block int, start long, n_ids long, bits int, doc_ids array<long>, offsets array<long>, packed binary"
)

ARROW_BLOCK = pa.schema(
    [("part", pa.int32()), ("block", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()), ("bits", pa.int32())]
    + [("doc_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())), ("packed", pa.binary())]
)


def bits_for(vocabulary: int) -> int:
    """Bits that tell all ids of a vocabulary apart."""
    return max(1, (vocabulary - 1).bit_length())


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Ids end to end, each in ``bits`` bits, the highest first; zeros fill the last byte."""
    wide = np.unpackbits(ids.astype(">u4").view(np.uint8)).reshape(-1, 32)
    return np.packbits(wide[:, 32 - bits :]).tobytes()


def unpack_bits(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` (exclusive); only their bytes are looked at."""
    first = start * bits // 8
    some = np.frombuffer(packed, np.uint8, -(-stop * bits // 8) - first, first)
    skip = start * bits - 8 * first
    own = np.unpackbits(some)[skip : skip + (stop - start) * bits].reshape(-1, bits)
    wide = np.zeros((stop - start, 32), np.uint8)
    wide[:, 32 - bits :] = own
    return np.packbits(wide).view(">u4").astype("<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encodes ``text`` of every document, appends ``end_id`` and writes blocks by ascending ``doc_id``.

    Texts are dealt to tasks by ranges of ``doc_id``; each task encodes and writes its range in
    order. A null or empty text is its end id alone. Null ids of documents come first, repeated
    ones follow each other (by text); further columns are left out.
    """
    bits = bits_for(encoder(tokenizer).tokenizer.get_vocab_size())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, part = encoder(tokenizer).encode, end_id.to_bytes(4, "little"), TaskContext.get().partitionId()
        block, start, names, offsets, ids, size = 0, 0, [], [], [], 0

        def full() -> pa.RecordBatch:
            packed = pack_bits(np.frombuffer(b"".join(ids), "<u4"), bits)
            row = (part, block, start, size, bits, names, offsets, packed)
            return pa.RecordBatch.from_pylist([dict(zip(ARROW_BLOCK.names, row))], ARROW_BLOCK)

        for batch in batches:
            for name, text in zip(*(x.to_pylist() for x in batch.columns)):
                own = encode(text) + end
                names.append(name)
                offsets.append(size)
                ids.append(own)
                size += len(own) // 4
                if size >= BLOCK_IDS:
                    yield full()
                    block, start, names, offsets, ids, size = block + 1, start + size, [], [], [], 0
        if names:
            yield full()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id", "text").mapInArrow(run, BLOCK_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` as little-endian unsigned 32-bit integers."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row for each task that wrote, so the running total is a small table.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("part_ids").over(before), F.lit(0)).alias("part_start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n_ids, bits, doc_ids, offsets, packed in zip(*(x.to_pylist() for x in batch.columns)):
                cuts, ids = np.array([*offsets, n_ids]), unpack_bits(packed, bits, 0, n_ids)
                own = pa.array([ids[x:y].tobytes() for x, y in zip(offsets, cuts[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(first + cuts[:-1]), pa.array(np.diff(cuts)), own],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    placed = blocks.join(parts, "part").select(
        (F.col("part_start") + F.col("start")).alias("first"), "n_ids", "bits", "doc_ids", "offsets", "packed"
    )
    return placed.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
