"""Fingerprints of texts whose parts keep their names wherever they stand.

Locally consistent parsing (Sahinalp and Vishkin, 1994) cuts a text into short phrases, names each by what it holds, and
cuts the row of names in the same way, level by level, until one name is left. Deterministic coin tossing decides where
to cut from a few neighbouring symbols only, so that equal passages get equal phrases, but for their ends, at any offset.
A fingerprint keeps a sample of the phrase names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.llm.text_arrays import Texts, mix, running_hash, slices, span_hash

# Phrase names kept of each text: the share of common phrases is off by about 0.05.
NAMES = 64
# A phrase of this level has about 15 bytes. Shorter ones stand in many texts of a language.
LONG_LEVEL = 3
# Texts with fewer long phrases are compared by their short ones.
FEW = 16

# Rows and bytes of text looked at together; the arrays take some fifty times their bytes.
AT_ONCE_ROWS, AT_ONCE_BYTES = 1000, 1 << 19

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _coin(before: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Twice the place of the lowest bit in which a symbol differs from the one before it, plus that bit.

    Neighbours that differ get labels that differ, of far fewer bits: below 128 for symbols of 64 bits.
    """
    change = symbols ^ before
    lowest = change & (~change + change.dtype.type(1))
    return 2 * np.bitwise_count(lowest - lowest.dtype.type(1)) + ((symbols & lowest) != 0).astype(np.uint8)


# The labels of all pairs of bytes, the one before times 256 plus the other.
_BYTE_COIN = _coin(np.repeat(np.arange(256, dtype=np.uint16), 256), np.tile(np.arange(256, dtype=np.uint16), 256))


def phrase_starts(symbols: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Where phrases begin in the symbols of some texts, whose first symbols are at ``firsts``; no text is empty.

    A run of one symbol counts once, so that all neighbours differ. Phrases begin at the least labels of their
    surroundings, so they have two runs or more and at most about ten.
    """
    new = np.ones(len(symbols), bool)
    new[1:] = symbols[1:] != symbols[:-1]
    new[firsts] = True
    runs = np.flatnonzero(new)
    labels, firsts = symbols[runs], np.searchsorted(runs, firsts)
    if labels.dtype != np.uint8:
        labels = np.append(np.uint8(0), _coin(labels[:-1], labels[1:]))
    for _ in range(3):  # from 8 bits to labels below 6
        labels = np.append(np.uint8(0), _BYTE_COIN[labels[:-1] * np.uint16(256) + labels[1:]])
    begins = np.zeros(len(labels), bool)
    begins[1:-1] = (labels[1:-1] < labels[:-2]) & (labels[1:-1] <= labels[2:])
    for near in range(5):  # the first labels depend on the text before
        begins[np.minimum(firsts + near, len(labels) - 1)] = False
    begins[np.append(firsts[1:], len(labels)) - 1] = False  # and the last one is compared with the text behind
    begins[firsts] = True
    return runs[begins]


def _named(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A name for every phrase, by its symbols and their order."""
    within = np.arange(len(symbols)) - np.repeat(starts, np.diff(np.append(starts, len(symbols))))
    return mix(np.add.reduceat(mix(symbols + within.astype(np.uint64) * _GOLDEN), starts))


def phrase_names(texts: Texts) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(level, names, text of each name) from the shortest phrases to the last text's only name; empty texts have none.

    A text is left out after the level that gives it a single name.
    """
    numbers = np.flatnonzero(np.diff(texts.bounds))
    if not len(numbers):
        return
    starts, level = phrase_starts(texts.data, texts.bounds[numbers]), 1
    symbols = mix(span_hash(running_hash(texts.data), starts, np.append(starts[1:], len(texts.data))))
    firsts = np.searchsorted(starts, texts.bounds[numbers])
    while True:
        counts = np.diff(np.append(firsts, len(symbols)))
        yield level, symbols, np.repeat(numbers, counts)
        more = counts > 1
        if not more.any():
            return
        symbols, numbers, counts = symbols[np.repeat(more, counts)], numbers[more], counts[more]
        firsts, level = np.cumsum(counts) - counts, level + 1
        starts = phrase_starts(symbols, firsts)
        symbols, firsts = _named(symbols, starts), np.searchsorted(starts, firsts)


def _least(found: list[tuple[np.ndarray, np.ndarray]], texts: int) -> list[np.ndarray]:
    """The least different names of each text, in order, from (text of each name, name)."""
    numbers, names = (np.concatenate(part) for part in zip((np.zeros(0, np.int64), np.zeros(0, np.uint64)), *found))
    keys = np.sort(numbers.astype(np.uint64) << np.uint64(32) | names >> np.uint64(32))
    keys = keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]
    bounds = np.searchsorted(keys >> np.uint64(32), np.arange(texts + 1, dtype=np.uint64))
    names = (keys & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    return [names[first : min(end, first + NAMES)] for first, end in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def sketch(texts: Texts) -> list[str]:
    """The fingerprint of each text: ``name/short phrases/long phrases``; an empty text has an empty one.

    The name is that of the whole text. Long phrases are those from LONG_LEVEL on, short ones the others, which only
    texts with few long ones keep. The least NAMES of them stand in order.
    """
    whole, short, long = np.zeros(len(texts), np.uint64), [], []
    for level, names, numbers in phrase_names(texts):
        whole[numbers] = names  # the last one stays
        (long if level >= LONG_LEVEL else short).append((numbers, names))
    long = _least(long, len(texts))
    few = np.array([len(names) < NAMES for names in long])
    short = _least([(numbers[few[numbers]], names[few[numbers]]) for numbers, names in short], len(texts))
    text = lambda names: " ".join([f"{name:08x}" for name in names.tolist()])
    filled = np.diff(texts.bounds) > 0
    return [f"{w:016x}/{text(s)}/{text(l)}" if some else "" for some, w, s, l in zip(filled, whole.tolist(), short, long)]


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with the fingerprint of each text column of ``columns``, under the name given for it.

    Every row is done by itself: equal texts have equal fingerprints, and different ones differ. Null and empty texts
    have an empty one. Existing columns of the new names are replaced. An empty table stays empty.
    """
    docs = docs.drop(*columns.values())
    schema = T.StructType(docs.schema.fields + [T.StructField(name, T.StringType(), False) for name in columns.values()])

    def fingerprinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, AT_ONCE_ROWS):
                rows = batch.slice(start, AT_ONCE_ROWS)
                found = [[f for part in slices(rows.column(c), AT_ONCE_BYTES) for f in sketch(part)] for c in columns]
                yield pa.RecordBatch.from_arrays([*rows.columns, *[pa.array(f, pa.string()) for f in found]], names=schema.names)

    return docs.mapInArrow(fingerprinted, schema)


def likeness(one: str, other: str) -> Column:
    """The estimated share of phrases that two fingerprints have in common: 0 to 1, and 1 for equal ones only.

    Twice the common phrases over those of both, among the names up to the last one that both fingerprints would keep.
    Short phrases are compared where a text has few long ones.
    """
    part = lambda fingerprint, n: F.split_part(F.col(fingerprint), F.lit("/"), F.lit(n))
    few = F.least(F.length(part(one, 3)), F.length(part(other, 3))) < 9 * FEW - 1
    names = lambda fingerprint: F.array_remove(F.split(F.when(few, part(fingerprint, 2)).otherwise(part(fingerprint, 3)), " "), "")
    # Each transform names what it takes, so that nothing is computed twice.
    pair = F.array(F.struct(names(one).alias("a"), names(other).alias("b")))
    last = lambda kept: F.when(F.size(kept) < NAMES, "~").otherwise(F.element_at(kept, -1))
    limited = F.transform(pair, lambda p: F.struct(p.a.alias("a"), p.b.alias("b"), F.least(last(p.a), last(p.b)).alias("last")))

    def share(p: Column) -> Column:
        both = F.size(F.filter(p.a, lambda name: name <= p.last)) + F.size(F.filter(p.b, lambda name: name <= p.last))
        return 2 * F.size(F.array_intersect(p.a, p.b)) / F.greatest(both, F.lit(1))

    return F.when(F.col(one) == F.col(other), 1.0).otherwise(F.least(F.transform(limited, share)[0], F.lit(0.99)))
