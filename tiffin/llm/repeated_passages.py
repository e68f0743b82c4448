"""Removal of passages that an earlier document already has, wherever they stand."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.text_arrays import Texts, mix, running_hash, slices, span_hash

PASSAGE = 50
# Bytes that two texts must share around an anchor before their surroundings are compared.
ANCHOR = 20
SIDE = PASSAGE - ANCHOR
BLOCK_BYTES = 4 << 20

NOTE = "block long, shard long, doc_id long, data binary"


def _sliding(values: np.ndarray, size: int, choose: np.ufunc) -> np.ndarray:
    """The least or largest of every ``size`` consecutive values, by doubling."""
    width = 1
    while 2 * width <= size:
        values = choose(values[:-width], values[width:])
        width *= 2
    return choose(values[: len(values) - size + width], values[size - width :]) if width < size else values


def anchor_places(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of 20-byte anchors, so that each passage of 50 bytes holds one, chosen by the passage's bytes alone.

    A passage's anchors are its 20-byte strings with the lowest hash. Equal passages thus have equal anchors in equal places.
    """
    data, count = texts.data, len(texts.data) - PASSAGE + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    starts = np.arange(len(data) - ANCHOR + 1)
    hashes = mix(span_hash(running_hash(data), starts, starts + ANCHOR))
    weights = (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    lowest = _sliding(weights, SIDE + 1, np.minimum)
    for end in texts.bounds[1:-1].tolist():  # passages don't run over the end of a text
        lowest[max(0, end - PASSAGE + 1) : end] = 0
    padding = np.zeros(SIDE, np.uint32)
    chosen = np.flatnonzero(_sliding(np.concatenate([padding, lowest, padding]), SIDE + 1, np.maximum) == weights)
    return chosen, hashes[chosen]


@dataclass
class Block:
    """A block of documents in doc_id order without later copies, and its anchors sorted by hash."""

    ids: np.ndarray
    texts: Texts
    copies: np.ndarray
    places: np.ndarray
    owners: np.ndarray
    hashes: np.ndarray

    def shards(self, hashes: np.ndarray, shards: int) -> np.ndarray:
        """Shards are ranges of hashes, so sorted anchors go to them in order."""
        return ((hashes >> np.uint64(40)) * np.uint64(shards) >> np.uint64(24)).astype(np.int64)


def _block(documents: pa.Table, notes: pa.Table) -> Block:
    documents = documents.sort_by("doc_id").combine_chunks()
    ids = documents.column("doc_id").to_numpy()
    copies = np.isin(ids, notes.column("doc_id").drop_null().to_numpy())
    texts = next(slices(documents.column("text").chunk(0), 1 << 62))
    places, hashes = anchor_places(texts)
    owners = np.searchsorted(texts.bounds, places, "right") - 1
    own = ~copies[owners]
    places, hashes, owners = places[own], hashes[own], owners[own]
    order = np.argsort(hashes, kind="stable")
    return Block(ids, texts, copies, places[order], owners[order], hashes[order])


def _answers(notes: pa.Table) -> list[bytes]:
    """What the shards sent back, in the order of the anchors."""
    notes = notes.filter(pa.compute.is_valid(notes.column("shard"))).sort_by("shard")
    return notes.column("data").to_pylist()


def _notes(block: list[int], shard: list[int], data: list[bytes]) -> pa.Table:
    return pa.table({"block": pa.array(block, pa.int64()), "shard": pa.array(shard, pa.int64()), "doc_id": pa.nulls(len(block), pa.int64()), "data": pa.array(data, pa.binary())})


def _split(values: np.ndarray, shards: np.ndarray) -> tuple[list[int], list[np.ndarray]]:
    cuts = np.flatnonzero(np.diff(shards)) + 1
    return (shards[np.append(0, cuts)].tolist(), np.split(values, cuts)) if len(shards) else ([], [])


def _distinct(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The block's distinct anchor hashes, which of them several documents have, and the number of each anchor's hash."""
    first = np.append(True, block.hashes[1:] != block.hashes[:-1])[: len(block.hashes)]
    starts = np.flatnonzero(first)
    several = np.minimum.reduceat(block.owners, starts) != np.maximum.reduceat(block.owners, starts) if len(starts) else first
    return block.hashes[first], several, np.cumsum(first) - 1


def common_to_documents(found: pa.Table) -> pa.Table:
    """For one shard's anchor hashes, a bit for each that says if two documents have it. The lowest bit of a hash marks several in one block."""
    parts = [np.frombuffer(data, np.uint64) for data in found.column("data").to_pylist()]
    codes, _ = pd.factorize(np.concatenate(parts) >> np.uint64(1))
    several = np.bincount(codes, minlength=1) > 1
    several[codes[np.concatenate(parts) & np.uint64(1) == 1]] = True
    answers = np.split(several[codes], np.cumsum([len(p) for p in parts])[:-1])
    return _notes(found.column("block").to_pylist(), found.column("shard").to_pylist(), [np.packbits(a).tobytes() for a in answers])


def _prefix_classes(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of equally long strings with the common prefix length of neighbours: (rank of each string, lengths)."""
    order = np.argsort(np.ascontiguousarray(strings).view(f"S{strings.shape[1]}").ravel(), kind="stable")
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.arange(len(order))
    common = np.zeros(len(order), np.int16)
    differ = strings[order[1:]] != strings[order[:-1]]
    common[1:] = np.where(differ.any(1), differ.argmax(1), strings.shape[1])
    return ranks, common


def earlier_passages(owners: np.ndarray, strings: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Which passages around each anchor also start in a document with a smaller id.

    ``strings`` has 30 bytes before each anchor, the anchor, and 30 bytes after it, of which ``before`` and ``after`` belong
    to the document. Bit n of a result stands for the passage that begins n bytes before the anchor. Texts from the
    anchors on form one suffix array, the bytes before them, read backwards, another. An interval of common prefixes at a
    given depth of the first, split by the left extensions at the remaining depth, has all occurrences of one passage.
    """
    order = np.argsort(owners, kind="stable")
    owners, strings, before, after = owners[order], strings[order], before[order], after[order]
    right_rank, right_common = _prefix_classes(strings[:, SIDE:])
    left_rank, left_common = _prefix_classes(strings[:, SIDE - 1 :: -1])
    bits = np.zeros(len(owners), np.uint32)
    for left in range(SIDE + 1):
        inside = np.flatnonzero((before >= left) & (after >= SIDE - left))
        right_interval = np.cumsum(right_common < PASSAGE - left)[right_rank[inside]]
        left_interval = np.cumsum(left_common < left)[left_rank[inside]]
        groups, unique = pd.factorize(right_interval * (len(owners) + 1) + left_interval)
        first = np.zeros(len(unique), np.int64)
        first[groups[::-1]] = owners[inside][::-1]
        bits[inside[owners[inside] > first[groups]]] |= np.uint32(1 << left)
    result = np.empty_like(bits)
    result[order] = bits
    return result


_SURROUNDINGS = np.dtype([("doc_id", "<i8"), ("before", "u1"), ("after", "u1"), ("text", "u1", (PASSAGE + SIDE,))])


def compare_surroundings(found: pa.Table) -> pa.Table:
    """For one shard's anchors with their surroundings, the passages around each that an earlier document has."""
    parts = [np.frombuffer(data, _SURROUNDINGS) for data in found.column("data").to_pylist()]
    rows = np.concatenate(parts)
    bits = earlier_passages(rows["doc_id"], rows["text"], rows["before"], rows["after"])
    answers = np.split(bits, np.cumsum([len(p) for p in parts])[:-1])
    return _notes(found.column("block").to_pylist(), found.column("shard").to_pylist(), [a.tobytes() for a in answers])


def _shared_anchors(block: Block, answers: list[bytes], sizes: np.ndarray, number: np.ndarray) -> np.ndarray:
    known = [np.unpackbits(np.frombuffer(a, np.uint8), count=n) for a, n in zip(answers, sizes)]
    return np.flatnonzero(np.concatenate(known)[number]) if known else np.zeros(0, np.int64)


KEPT = "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary"


def without_repeats(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, n_bytes, spans, kept) per document: its removed spans, and its text in UTF-8 without them.

    Each byte goes that is part of a 50-byte string which also starts in a document with a smaller doc_id. All texts are
    judged as they came in. Texts shorter than that are kept; null texts are empty. doc_id must be an integer and unique;
    other columns are ignored.

    Documents are dealt into blocks once. Each block asks shards, first which of its anchors other documents have, then,
    for those alone, which passages around them came earlier. Only hashes, short surroundings and bits travel.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    blocks = int((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes) + 1
    texts = texts.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))

    digests = texts.filter(F.octet_length("text") >= PASSAGE).select("block", "doc_id", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("found")).filter("found > 1")
    copies = digests.join(firsts, "digest").filter("doc_id > first_id").select(F.col("block").alias("block"), F.lit(None).cast("long").alias("shard"), F.col("doc_id").alias("doc_id"), F.lit(None).cast("binary").alias("data"))

    def ask_hashes(documents: pa.Table, notes: pa.Table) -> pa.Table:
        if not documents.num_rows:
            return _notes([], [], [])
        block = _block(documents, notes)
        hashes, several, _ = _distinct(block)
        marked = (hashes & ~np.uint64(1)) | several.astype(np.uint64)
        shards, parts = _split(marked, block.shards(hashes, blocks))
        return _notes([documents.column("block")[0].as_py()] * len(shards), shards, [p.tobytes() for p in parts])

    def shared(block: Block, answers: list[bytes]) -> np.ndarray:
        hashes, _, number = _distinct(block)
        return _shared_anchors(block, answers, np.unique(block.shards(hashes, blocks), return_counts=True)[1], number)

    def ask_passages(documents: pa.Table, notes: pa.Table) -> pa.Table:
        if not documents.num_rows:
            return _notes([], [], [])
        block = _block(documents, notes)
        chosen = shared(block, _answers(notes))
        places, owners = block.places[chosen], block.owners[chosen]
        rows = np.zeros(len(chosen), _SURROUNDINGS)
        rows["doc_id"] = block.ids[owners]
        rows["before"] = np.minimum(places - block.texts.bounds[owners], SIDE)
        rows["after"] = np.minimum(block.texts.bounds[owners + 1] - places - ANCHOR, SIDE)
        padded = np.concatenate([np.zeros(SIDE, np.uint8), block.texts.data, np.zeros(SIDE, np.uint8)])
        rows["text"] = np.lib.stride_tricks.sliding_window_view(padded, PASSAGE + SIDE)[places]
        shards, parts = _split(rows, block.shards(block.hashes[chosen], blocks))
        return _notes([documents.column("block")[0].as_py()] * len(shards), shards, [p.tobytes() for p in parts])

    def remove(documents: pa.Table, notes: pa.Table) -> pa.Table:
        block = _block(documents, notes) if documents.num_rows else None
        rows: dict[str, list] = {"doc_id": [], "n_bytes": [], "spans": [], "kept": []}
        if block:
            # The notes hold both answers: bits for all distinct anchors, then the passages of the shared ones.
            notes = notes.filter(pa.compute.is_valid(notes.column("shard")))
            chosen = shared(block, _answers(notes.filter(pa.compute.less(notes.column("shard"), blocks))))
            passages = np.frombuffer(b"".join(_answers(notes.filter(pa.compute.greater_equal(notes.column("shard"), blocks)))), np.uint32)
            edges = np.zeros(len(block.texts.data) + 1, np.int64)
            for left in range(SIDE + 1):
                starts = block.places[chosen[(passages >> np.uint32(left)) & np.uint32(1) == 1]] - left
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + PASSAGE, -1)
            gone = np.cumsum(edges)[:-1] > 0
            for row, (start, end) in enumerate(zip(block.texts.bounds[:-1].tolist(), block.texts.bounds[1:].tolist())):
                here = gone[start:end] | block.copies[row]
                steps = np.flatnonzero(np.diff(np.concatenate([[False], here, [False]]).astype(np.int8)))
                rows["doc_id"].append(int(block.ids[row]))
                rows["n_bytes"].append(end - start)
                rows["spans"].append([{"start": a, "end": b} for a, b in steps.reshape(-1, 2).tolist()])
                rows["kept"].append(block.texts.data[start:end][~here].tobytes())
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.table({"doc_id": pa.array(rows["doc_id"], pa.int64()), "n_bytes": pa.array(rows["n_bytes"], pa.int64()), "spans": pa.array(rows["spans"], pa.list_(span)), "kept": pa.array(rows["kept"], pa.binary())})

    dealt = texts.groupBy("block")
    hashes = dealt.cogroup(copies.groupBy("block")).applyInArrow(ask_hashes, NOTE)
    common = hashes.groupBy("shard").applyInArrow(common_to_documents, NOTE)
    surroundings = dealt.cogroup(copies.union(common).groupBy("block")).applyInArrow(ask_passages, NOTE)
    passages = surroundings.groupBy("shard").applyInArrow(compare_surroundings, NOTE).withColumn("shard", F.col("shard") + blocks)
    return dealt.cogroup(copies.union(common).union(passages).groupBy("block")).applyInArrow(remove, KEPT)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much of it repeats earlier documents, and a checksum of what is left."""
    kept = without_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return kept.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
