"""Documents that repeat benchmark items, also in another order of passages."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tiffin.llm.text_arrays import Texts, gram_hash, ranges, slices, words

MIN_WORDS = 5
MIN_COVERAGE = 0.5
# Benchmark words per pass over the documents; the seeds of one pass take 16 bytes a word.
BLOCK_WORDS = 1 << 21

# Punctuation parts words too, so a reformatted item still matches.
SEPARATORS = np.array([not (chr(b).isalnum() if b < 128 else True) for b in range(256)])


@dataclass
class Block:
    """Some benchmark items: their word counts, every seed of each size as sorted (hash, item, place), and a seed's usual size."""

    ids: list
    sizes: np.ndarray
    seeds: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    min_words: int


def _lowered(column: pa.Array) -> Iterator[Texts]:
    return slices(pc.utf8_lower(column.cast(pa.large_string())))


def benchmark_blocks(benchmark: DataFrame, min_words: int, block_words: int) -> Iterator[Block]:
    """The items as seed tables of bounded size. Items with fewer words than a seed are one seed, for whole documents only; those without words match nothing."""

    def block(ids: list, texts: list[str]) -> Block:
        hashes, bounds = [], [0]
        for part in _lowered(pa.array(texts, pa.string())):
            found = words(part, SEPARATORS)
            hashes.append(found.hashes)
            bounds += list(found.bounds[1:] + bounds[-1])
        sizes, starts, hashes = np.diff(bounds), np.array(bounds[:-1]), np.concatenate(hashes)
        seeds = {}
        for size in sorted({int(min(min_words, n)) for n in sizes if n}):
            items = np.flatnonzero(np.minimum(sizes, min_words) == size)
            counts = sizes[items] - size + 1
            places = ranges(np.zeros(len(items)), counts)
            item = np.repeat(items, counts)
            grams = gram_hash(hashes, size)[starts[item] + places]
            order = np.argsort(grams, kind="stable")
            seeds[size] = grams[order], item[order], places[order]
        return Block(ids, sizes, seeds, min_words)

    ids, texts, size = [], [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        ids.append(row[0])
        texts.append(row[1] or "")
        size += len(texts[-1]) // 2 + 1
        if size >= block_words:
            yield block(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield block(ids, texts)


def tiles(at: np.ndarray, place: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling of a document and an item from their common seeds of ``size`` words.

    Seeds next to each other on a diagonal join into maximal matches. The longest one (ties: the first) is marked as a
    tile; what it leaves free of other matches competes again, if it has ``size`` words. Gives (document word, item
    word, words).
    """
    order = np.lexsort((at, at - place))
    at, place = at[order], place[order]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (np.diff(place) != 1)]))
    lengths = np.diff(np.concatenate([first, [len(at)]])) + size - 1
    queue = [(-int(n), int(i), int(j)) for n, i, j in zip(lengths, at[first], place[first])]
    heapq.heapify(queue)
    low = int(at.min())
    in_document, in_item = np.zeros(int(at.max()) - low + size, bool), np.zeros(int(place.max()) + size, bool)
    found = []
    while queue:
        n, i, j = heapq.heappop(queue)
        taken = in_document[i - low : i - low - n] | in_item[j : j - n]
        if not taken.any():
            found.append((i, j, -n))
            in_document[i - low : i - low - n] = in_item[j : j - n] = True
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[True], taken, [True]]).astype(np.int8)))
        for a, b in edges.reshape(-1, 2):
            if b - a >= size:
                heapq.heappush(queue, (int(a - b), i + int(a), j + int(a)))
    return found


def _matches(texts: Texts, block: Block, min_coverage: float) -> Iterator[tuple[int, int, int, int]]:
    """(row, item, covered words, tiles) of every document and item with enough coverage."""
    found = words(texts, SEPARATORS)
    row_of = np.repeat(np.arange(len(texts)), np.diff(found.bounds))
    for size, (seeds, items, places) in block.seeds.items():
        grams = gram_hash(found.hashes, size)
        left = np.searchsorted(seeds, grams)
        hits = np.flatnonzero(seeds[np.minimum(left, len(seeds) - 1)] == grams)
        hits = hits[row_of[hits] == row_of[hits + size - 1]]
        if size < block.min_words:  # a few words stand in many texts by chance, so these must be all there is
            hits = hits[np.diff(found.bounds)[row_of[hits]] == size]
        counts = np.searchsorted(seeds, grams[hits], "right") - left[hits]
        seed, at = ranges(left[hits], counts), np.repeat(hits, counts)
        pair = row_of[at] * len(block.ids) + items[seed]
        order = np.argsort(pair, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(pair[order])) + 1) if len(order) else ():
            item = int(items[seed[group[0]]])
            # Distinct item words that any seed covers bound the coverage from above, so most chance matches end here.
            if len(np.unique(places[seed[group]])) * size >= min_coverage * block.sizes[item]:
                parts = tiles(at[group], places[seed[group]], size)
                covered = sum(n for _, _, n in parts)
                if covered >= min_coverage * block.sizes[item]:
                    yield texts.first_row + int(row_of[at[group[0]]]), item, covered, len(parts)


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS, min_coverage: float = MIN_COVERAGE, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(doc_id, item_id, item_words, covered_words, tiles) for each document that covers enough of a benchmark item.

    Words are lower-cased runs of letters and digits. A document covers the item's words that tiles of at least
    ``min_words`` matching words contain; the tiles may stand in any order and place. An item of fewer words matches only
    documents of the same words. The benchmark is the query set:
    blocks of bounded size go to all tasks, and each takes one pass over the documents, which are never shuffled.
    Repeated document rows give repeated results. Null or empty texts and items match nothing.
    """
    spark = documents.sparkSession
    key, item = documents.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {key}, item_id {item}, item_words int, covered_words int, tiles int"
    result = spark.createDataFrame([], schema)
    fields = to_arrow_schema(result.schema)
    for block in benchmark_blocks(benchmark, min_words, block_words):
        shared = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            block = shared.value
            for batch in batches:
                ids = batch.column("doc_id")
                rows = [(ids[row].as_py(), block.ids[item], int(block.sizes[item]), covered, parts) for texts in _lowered(batch.column("text")) for row, item, covered, parts in _matches(texts, block, min_coverage)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), fields)], schema=fields)

        result = result.union(documents.select("doc_id", "text").mapInArrow(search, schema))
    return result


def without_benchmark(documents: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS, min_coverage: float = MIN_COVERAGE, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The documents that cover no benchmark item, unchanged, in one pass per block of the benchmark and without a shuffle.

    Null and empty texts and those with a null doc_id are judged like any other, so texts without words stay; repeated
    rows stay or go together.
    """
    for block in benchmark_blocks(benchmark, min_words, block_words):
        shared = documents.sparkSession.sparkContext.broadcast(block)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for texts in _lowered(batch.column("text")):
                    for row, *_ in _matches(texts, shared.value, min_coverage):
                        clean[row] = False
                yield batch.filter(pa.array(clean))

        documents = documents.mapInArrow(keep, documents.schema)
    return documents


def leaked_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it repeats."""
    documents, benchmark = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return benchmark_matches(documents, benchmark)
