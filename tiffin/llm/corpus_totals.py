"""Totals over all documents for the words or word pairs that each block of them has.

Blocks of documents send sorted hashes with small numbers to shards, which each know a range of hashes. The shards' answers are
written down, and the next pass over the documents brings each block's texts and answers together.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.text_arrays import sort_order
from tiffin.session import fresh_dir

# Bits of a hash that travel. Among a billion different items, about seven pairs of them share one.
ID_BITS = 56
BLOCK_BYTES = 24 << 20
# A block handles its pairs in so many steps, each for a run of shards, to save memory.
SHARD_RUNS = 12
NOTE = "part int, block int, shard int, data array<binary>"
NOTE_FIELDS = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("shard", pa.int32()), ("data", pa.list_(pa.binary()))])
# Where a note has a block's texts in place of a shard.
TEXTS = -1


def packed(values: np.ndarray) -> bytes:
    """Rows of integers from 0 in few bytes: the lowest bytes of a row are compressed together, then the next ones, which are mostly 0."""
    table = np.atleast_2d(values).astype("<u8", order="C")
    planes = (np.ascontiguousarray(row.view(np.uint8).reshape(-1, 8).T) for row in table)
    return pickle.dumps((table.shape, [pa.compress(plane.tobytes(), "zstd", asbytes=True) if plane.any() else b"" for row in planes for plane in row]))


def unpacked(data: bytes) -> np.ndarray:
    """What was ``packed``, in two dimensions."""
    (rows, size), planes = pickle.loads(data)
    table = np.zeros((rows * 8, size), np.uint8)
    for plane, part in zip(table, planes):
        if part:
            plane[:] = np.frombuffer(pa.decompress(part, size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(table.reshape(rows, 8, size).transpose(0, 2, 1)).view("<i8").reshape(rows, size)


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct ids of the hashes, where each comes first, and the number of each hash's id."""
    unused = np.uint64(64 - ID_BITS)
    ids = hashes >> unused
    order = sort_order(ids << unused)
    ids = ids[order]
    new = np.append(True, ids[1:] != ids[:-1])[: len(ids)]
    number = np.empty_like(order)
    number[order] = np.cumsum(new, dtype=order.dtype) - 1
    return ids[new].astype(np.int64), order[new], number


def rows_in_order(documents: DataFrame) -> DataFrame:
    """(doc_id, lang, text) in the documents' own partitions, in an order that is the same each time they are read.

    Texts of a language stand together, which also packs them more tightly.
    """
    return documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), "text").sortWithinPartitions("lang", "text")


def blocks(batches: Iterable[pa.RecordBatch], limit: int) -> Iterator[tuple[tuple[int, int], pa.Table]]:
    """All rows of a task, in blocks of about ``limit`` bytes of text, each with its place: the partition and its number there."""
    part, number, held, size = TaskContext.get().partitionId(), 0, [], 0
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = before = 0
        while start < batch.num_rows:
            end = min(int(np.searchsorted(sizes, before + limit - size)) + 1, batch.num_rows)
            held.append(batch.slice(start, end - start))
            size += int(sizes[end - 1]) - before
            start, before = end, int(sizes[end - 1])
            if size >= limit:
                yield (part, number), pa.Table.from_batches(held)
                number, held, size = number + 1, [], 0
    if held:
        yield (part, number), pa.Table.from_batches(held)


def note_batch(notes: Iterable[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*notes), NOTE_FIELDS)], NOTE_FIELDS)


def shard_ranges(shards: int) -> Iterator[tuple[range, np.uint64, np.uint64]]:
    """All shards in a few runs, each with the lowest and the highest hash that it knows. Blocks handle one run at a time to save memory."""
    unused = 64 - ID_BITS
    for start in range(0, shards, step := -(-shards // SHARD_RUNS)):
        end = min(start + step, shards)
        yield range(start, end), np.uint64(first_id(start, shards) << unused), np.uint64((first_id(end, shards) << unused) - 1)


def first_id(shard: int, shards: int) -> int:
    return (shard << ID_BITS) // shards


def questions(place: tuple[int, int], ids: np.ndarray, numbers: np.ndarray, run: range, shards: int, *more: bytes) -> pa.RecordBatch:
    """Sorted ids of the block at ``place`` and their columns of ``numbers``, for each shard of a run."""
    cuts = np.searchsorted(ids, [first_id(shard, shards) for shard in run[1:]]).tolist()
    parts = zip(run, pairwise([0, *cuts, len(ids)]))
    return note_batch((*place, shard, [packed(np.diff(ids[start:end], prepend=0)), packed(numbers[:, start:end]), *more]) for shard, (start, end) in parts)


def asked(notes: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids that a shard was sent, as hashes, the rows of their numbers, and the bounds of the blocks' parts."""
    parts = notes.column("data").to_pylist()
    ids = [np.cumsum(unpacked(part[0])[0]) for part in parts]
    hashes = np.concatenate(ids).astype(np.uint64) << np.uint64(64 - ID_BITS)
    return hashes, joined(parts, 1), np.cumsum([0, *map(len, ids)])


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Here Spark removes a query's shuffle files when its result is written, not when the driver next collects its garbage."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def answers(asked: DataFrame, answer: Callable[[pa.Table], list[list[bytes]]]) -> DataFrame:
    """A note for each one that was sent to a shard, with what ``answer`` made of all that the shard got."""

    def run(notes: pa.Table) -> pa.Table:
        notes = notes.sort_by([("part", "ascending"), ("block", "ascending")])
        return notes.set_column(3, NOTE_FIELDS.field("data"), pa.array(answer(notes), NOTE_FIELDS.field("data").type))

    spark = asked.sparkSession
    path = fresh_dir(spark, "corpus-totals")
    with shuffles_removed(spark):
        asked.groupBy("shard").applyInArrow(run, NOTE).write.parquet(path)
    return spark.read.schema(NOTE).parquet(path)


def with_answers(rows: DataFrame, block_bytes: int, found: list[DataFrame], use: Callable[..., Iterable[pa.RecordBatch] | pa.Table], schema: str) -> DataFrame:
    """What ``use`` makes of each block: it gets the block's place, its documents and, for each of ``found``, the answers of all shards in order."""

    kinds = len(found)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for place, table in blocks(batches, block_bytes):
            out = pa.BufferOutputStream()
            with pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as stream:
                stream.write_table(table)
            yield note_batch([(*place, TEXTS, [out.getvalue().to_pybytes()])])

    def run(notes: pa.Table) -> pa.Table:
        notes = notes.sort_by([("shard", "ascending"), ("question", "ascending")])
        (documents,), *data = notes.column("data").to_pylist()
        place = notes.column("part")[0].as_py(), notes.column("block")[0].as_py()
        del notes
        return use(place, pa.ipc.open_stream(documents).read_all(), *(data[n::kinds] for n in range(kinds)))

    notes = rows.mapInArrow(texts, NOTE).withColumn("question", F.lit(0))
    for number, answer in enumerate(found):
        notes = notes.union(answer.withColumn("question", F.lit(number)))
    return notes.groupBy("part", "block").applyInArrow(run, schema)


def joined(parts: list[list[bytes]], item: int) -> np.ndarray:
    """One item of all parts side by side, with a column for each id."""
    return np.concatenate([unpacked(part[item]) for part in parts], axis=1)
