"""Texts of an Arrow batch as flat byte arrays, with hashes of many substrings at once.

Tasks that look at every word or byte of a corpus work on these arrays: one
NumPy call then covers thousands of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

# Bytes handled at a time, so that a task's arrays stay within some tens of megabytes. A longer text is a slice by itself.
SLICE_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass
class Texts:
    """Some rows' texts in UTF-8, one after another: text i is ``data[bounds[i]:bounds[i + 1]]``; a null text is empty."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def running(self) -> np.ndarray:
        """The ``running_hash`` of the bytes."""
        return running_hash(self.data)

    def lowered(self) -> Texts:
        """With A-Z in lower case; other letters stay."""
        return Texts(self.first_row, _LOWER[self.data], self.bounds)


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The whole column in order, in slices of about ``limit`` bytes or one text."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        bounds = offsets[start : end + 1]
        yield Texts(start, data[bounds[0] : bounds[-1]], bounds - bounds[0])
        start = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of SplitMix64); equal values stay equal."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sort_order(hashes: np.ndarray) -> np.ndarray:
    """A stable argsort of 64-bit hashes, several times as fast: places are sorted as the low bits of what they belong to."""
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    keys = hashes & ~low
    keys |= np.arange(len(hashes), dtype=np.uint64)
    keys.sort()
    order = (keys & low).astype(np.int32 if len(hashes) < 1 << 31 else np.int64)
    keys &= ~low
    found = hashes[order]
    mixed = keys[1:] == keys[:-1]
    mixed &= found[1:] != found[:-1]
    if mixed.any():  # the few that differ in low bits only
        again = np.flatnonzero(np.isin(keys, keys[1:][mixed]))
        order[again] = order[again][np.argsort(found[again], kind="stable")]
    return order


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, kept for the worker's next batches."""
    global _powers
    if len(_powers[0]) <= n:
        size, out = max(n + 1, min(2 * n, SLICE_BYTES + 4096)), []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            values = np.full(size, base, np.uint64)
            values[0] = 1
            out.append(np.multiply.accumulate(values))
        _powers = tuple(out)
    return _powers


def running_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hash`` gives the hash of any span."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers_to(len(data))[0][: len(data)], out=out[1:])
    return out


def span_hash(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans [start, end); equal bytes give equal hashes wherever they stand."""
    return (running[ends] - running[starts]) * _powers_to(len(running))[1][starts]


@dataclass
class Words:
    """Runs of bytes that aren't separators (white space unless stated), in order; text i has ``bounds[i]:bounds[i + 1]`` of them."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def words(texts: Texts, separators: np.ndarray = SPACE) -> Words:
    """Every word of the slice with its hash; ``separators`` says of each byte value if it parts words."""
    inside = np.zeros(len(texts.data) + 2, np.int8)
    inside[1:-1] = ~separators[texts.data]
    steps = np.diff(inside)
    begins = steps[:-1] == 1
    finishes = steps[1:] == -1
    # A text ends its last word and begins the next one's first, though no white space stands between.
    seams = texts.bounds[1:-1]
    seams = seams[(seams > 0) & (seams < len(texts.data))]
    seams = seams[(inside[seams] == 1) & (inside[seams + 1] == 1)]
    begins[seams] = True
    finishes[seams - 1] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    hashes = mix(span_hash(texts.running, starts, ends))
    return Words(starts, ends, hashes, np.searchsorted(starts, texts.bounds))


def gram_hash(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive items; runs may cross texts, which callers leave out."""
    count = max(0, len(hashes) - size + 1)
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + hashes[k : k + count]
    return mix(out)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, one range after another."""
    counts = np.asarray(counts, np.int64)
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum(), dtype=np.int64) + np.repeat(np.asarray(starts, np.int64) - before, counts)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Join batches sorted by the integer column ``key`` so that no group is split; with the bounds of the groups."""
    held: list[pa.RecordBatch] = []

    def joined() -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(held).combine_chunks()
        keys = table.column(key).to_numpy()
        return table, np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))  # where the group starts that the next batch may continue
        if held and (last or held[-1].column(key)[-1].as_py() != keys[0]):
            held.append(batch.slice(0, last))
            yield joined()
            held = []
        elif last:
            held = [batch.slice(0, last)]
            yield joined()
            held = []
        held.append(batch.slice(last))
    if held:
        yield joined()
