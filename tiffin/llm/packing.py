"""Packing of tokenized documents into training sequences of fixed length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tiffin.llm.text_arrays import ranges, slices
from tiffin.llm.tokens import CorpusEncoder, default_tokenizer, shared_definition
from tiffin.session import fresh_dir

SEQUENCE_TOKENS = 1024
END_ID = 2
# Bytes of text encoded at a time; their ids and places take some hundred times as much.
ENCODED_BYTES = 1 << 20


def token_pieces(documents: DataFrame, tokenizer_file: str, most: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Each document's token ids and an end mark, in pieces of at most ``most``: (doc_id, piece, start, length, part, number, ids).

    Only documents with more tokens are cut; all pieces but the first have ``most`` tokens. ``ids`` holds little-endian
    unsigned 32-bit numbers. A null text is empty and gives the end mark alone. ``number`` counts the pieces of the same
    length before this one in its task, ``part``, so that packing needn't move the ids to number them.
    """
    definition = shared_definition(documents.sparkSession, tokenizer_file)
    key = documents.schema["doc_id"].dataType

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = CorpusEncoder(definition.value), TaskContext.get().partitionId(), np.zeros(most + 1, np.int64)
        for batch in batches:
            for texts in slices(batch.column("text"), ENCODED_BYTES):
                ids, bounds = encoder.encode(texts)
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
                sizes = np.diff(bounds) + 1
                firsts = np.cumsum(sizes) - sizes
                pieces = (sizes - 1) // most + 1
                row, piece = np.repeat(np.arange(len(sizes)), pieces), ranges(np.zeros(len(pieces)), pieces)
                head = (sizes - (pieces - 1) * most)[row]
                start = np.where(piece == 0, 0, head + (piece - 1) * most)
                length = np.where(piece == 0, head, most)
                number = seen[length] + pd.Series(length).groupby(length).cumcount().to_numpy()
                seen += np.bincount(length, minlength=most + 1)
                offsets = np.append((firsts[row] + start) * 4, len(ids) * 4).astype(np.int32)
                packed = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(offsets), pa.py_buffer(ids.tobytes())])
                doc_id = batch.column("doc_id").slice(texts.first_row, len(texts)).take(pa.array(row)).cast(to_arrow_type(key))
                yield pa.RecordBatch.from_arrays([doc_id, pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(np.full(len(row), part)), pa.array(number), packed], ["doc_id", "piece", "start", "length", "part", "number", "ids"])

    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {key.simpleString()}, piece int, start long, length long, part long, number long, ids binary")


def best_two_fit(counts: np.ndarray) -> np.ndarray:
    """Pack ``counts[n]`` pieces of each length n into sequences of ``len(counts) - 1`` tokens.

    A sequence takes the longest piece left and then, again and again, the longest one that fits. Two unpacked pieces
    then replace its shortest piece, if they fill the gap with it more tightly. The same filling is repeated for as many
    sequences as the pieces allow, so the work depends on the number of lengths, not of pieces. Gives a row for each
    place in a filling: (length, first piece of that length, first sequence, offset), sorted.
    """
    left, room = counts.copy(), len(counts) - 1
    left[0] = 0
    taken, slots, sequence = np.zeros_like(left), [], 0
    lengths = np.arange(room + 1)
    while left.any():
        filling, gap, free = [], room, left.copy()
        while len(fits := np.flatnonzero(free[: gap + 1])):
            filling.append(int(fits[-1]))
            free[filling[-1]] -= 1
            gap -= filling[-1]
        if gap:
            shortest = filling[-1]
            span = shortest + gap
            partner = np.maximum.accumulate(np.where(free[: span + 1] > 0, lengths[: span + 1], 0))[::-1]
            usable = (free[: span + 1] > 0) & (partner > 0) & ((partner != lengths[: span + 1]) | (free[: span + 1] > 1))
            both = np.where(usable, lengths[: span + 1] + partner, 0)
            if both.max() > shortest:
                one = int(both.argmax())
                filling[-1:] = sorted((one, int(partner[one])), reverse=True)
        used = np.bincount(filling, minlength=room + 1)
        times = int((left[used > 0] // used[used > 0]).min())
        offset = 0
        for length in filling:
            slots.append((length, taken[length], sequence, offset))
            taken[length] += times
            offset += length
        left -= used * times
        sequence += times
    return np.array(sorted(slots), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Replace ``part`` and ``number`` of a written table of pieces by their ``sequence_id`` and ``offset``.

    Only the number of pieces of each length reaches the driver. A table of how many pieces of each length every part has
    makes the numbers run through all parts; a piece's number then finds its place. The pieces themselves stay where
    they are while that table is small enough for Spark to send to all tasks. Every other column is kept; repeated
    rows are packed each; no rows give an empty table.
    """
    counts = _written(pieces.groupBy("length", "part").count(), "piece-counts")
    sizes = {row["length"]: row["count"] for row in counts.groupBy("length").agg(F.sum("count").alias("count")).collect()}
    slots = best_two_fit(np.array([sizes.get(n, 0) for n in range(most + 1)], np.int64))
    keys, sequences, offsets = (slots[:, 0] << 44) + slots[:, 1], slots[:, 2], slots[:, 3]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        key = (length.to_numpy(np.int64) << 44) + number.to_numpy(np.int64)
        slot = np.searchsorted(keys, key, "right") - 1
        return pd.DataFrame({"sequence_id": sequences[slot] + key - keys[slot], "offset": offsets[slot]})

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = _written(counts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first")), "first-numbers")
    placed = pieces.join(firsts, ["length", "part"]).withColumn("_place", place("length", F.col("_first") + F.col("number")))
    return placed.select(*(F.col(f"`{c}`") for c in pieces.columns if c not in ("part", "number")), "_place.sequence_id", "_place.offset")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: (sequence_id, doc_ids, offsets, ids), ready for training."""
    piece = F.struct("offset", "doc_id", "ids")
    ordered = packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
    ids = F.aggregate("pieces", F.lit(b""), lambda done, p: F.concat(done, p["ids"]))
    return ordered.select("sequence_id", F.col("pieces.doc_id").alias("doc_ids"), F.col("pieces.offset").alias("offsets"), ids.alias("ids"))


def _written(rows: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def written_pieces(pieces: DataFrame) -> DataFrame:
    """The pieces as a table in the shared folder, so that texts are encoded once."""
    return _written(pieces, "token-pieces")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of each document was packed, with a checksum of its token ids."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    pieces = token_pieces(documents, tokenizer_file or default_tokenizer())
    return pack(written_pieces(pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")))
