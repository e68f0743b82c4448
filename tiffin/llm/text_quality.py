"""Quality rules for texts: plain counts, and how unusual a text is for its language."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.corpus_totals import BLOCK_BYTES, NOTE, answers, asked, blocks, distinct, joined, packed, questions, rows_in_order, shard_ranges, unpacked, with_answers
from tiffin.llm.text_arrays import SPACE, Texts, gram_hash, mix, slices, sort_order, span_hash, words
from tiffin.session import fresh_dir

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
# What is taken off the number of different words before a word.
WORD_DISCOUNT = 0.75
# How many spreads from its language's median a text is an outlier (Iglewicz and Hoaglin, 1993).
WIDTH = 3.5
# Bytes of text for each shard that counts pairs and words.
SHARD_BYTES = 8 << 20
# Bytes of text whose words are looked up at a time.
SLICE_BYTES = 256 << 10


def language_hashes(langs: pa.Array) -> np.ndarray:
    """A 64-bit hash of each language's name."""
    names = langs.dictionary_encode()
    hashes = [int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in names.dictionary.to_pylist()]
    return np.array(hashes, np.uint64)[names.indices.to_numpy()]


def text_keys(texts: Texts, langs: np.ndarray) -> np.ndarray:
    """A hash of each text and its language. Its last bit says which half of the texts it belongs to, so copies share a half."""
    return mix(span_hash(texts.running, texts.bounds[:-1], texts.bounds[1:]) + mix(langs))


def word_chain(texts: Texts, langs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with their languages, and the text of each; after a text's last word comes a mark for its end."""
    found = words(texts)
    filled = np.flatnonzero(np.diff(found.bounds))
    owners = np.repeat(np.arange(len(texts)), np.diff(found.bounds))
    ends = found.bounds[1:][filled]
    owners = np.insert(owners, ends, filled)
    return mix(np.insert(found.hashes, ends, np.uint64(0)) + langs[owners]), owners


@dataclass
class Pairs:
    """The different word pairs of a block that a run of shards knows, sorted by id, with the numbers of their words.

    ``owners`` has the document of each place where one stands, ``number`` which one it is.
    """

    run: range
    ids: np.ndarray
    first: np.ndarray
    second: np.ndarray
    owners: np.ndarray
    number: np.ndarray


@dataclass
class Part:
    """The words of some texts of a block one after another, by their numbers among the block's different words.

    ``owners`` has the document of each, ``following`` the hash of the pair that it begins, if it is ``inside`` a text.
    """

    owners: np.ndarray
    number: np.ndarray
    following: np.ndarray
    inside: np.ndarray


@dataclass
class Chains:
    """All words of a block of documents, and its different ``words``, sorted by id.

    ``half`` is that of each document, ``word_lang`` the language of each different word, as a place in ``langs``.
    """

    half: np.ndarray
    langs: np.ndarray
    parts: list[Part]
    words: np.ndarray
    word_lang: np.ndarray

    def pairs(self, shards: int) -> Iterator[Pairs]:
        """All pairs, one run of shards after another."""
        for run, low, high in shard_ranges(shards):
            found = []
            for part in self.parts:
                at = np.flatnonzero(part.inside & (part.following >= low) & (part.following <= high))
                found.append((part.following[at], part.number[at], part.number[at + 1], part.owners[at]))
            hashes, first, second, owners = map(np.concatenate, zip(*found))
            ids, at, number = distinct(hashes)
            yield Pairs(run, ids, first[at], second[at], owners, number)


def block_texts(rows: pa.Table) -> Iterator[Texts]:
    """The texts in small slices; ``first_row`` counts from the start of the block."""
    start = 0
    for column in rows.column("text").chunks:
        for texts in slices(column, SLICE_BYTES):
            yield replace(texts, first_row=start + texts.first_row)
        start += len(column)


def chains(rows: pa.Table) -> Chains:
    langs, lang = np.unique(language_hashes(rows.column("lang").combine_chunks()), return_inverse=True)
    half, parts, words, word_lang = [], [], [], []
    for texts in block_texts(rows):
        here = lang[texts.first_row : texts.first_row + len(texts)]
        half.append((text_keys(texts, langs[here]) & np.uint64(1)).astype(np.int8))
        chain, owners = word_chain(texts, langs[here])
        _, at, number = distinct(chain)
        words.append(chain[at])
        word_lang.append(here[owners[at]].astype(np.int32))
        following, inside = np.zeros(len(chain), np.uint64), np.zeros(len(chain), bool)
        following[:-1], inside[:-1] = gram_hash(chain, 2), owners[1:] == owners[:-1]
        parts.append(Part((owners + texts.first_row).astype(np.int32), number, following, inside))
    # Each part has numbered its own words; now they get their numbers in the block.
    bounds = np.cumsum([0, *map(len, words)])
    words, at, number = distinct(np.concatenate(words))
    for part, start in zip(parts, bounds):
        part.number = number[start:][part.number]
    return Chains(np.concatenate(half), langs, parts, words, np.concatenate(word_lang)[at])


def pair_counts(block: Chains, pairs: Pairs) -> np.ndarray:
    """How often the block has each of the pairs, in all and in the later half of the texts."""
    later = np.bincount(pairs.number, block.half[pairs.owners], len(pairs.ids))
    return np.stack([np.bincount(pairs.number, minlength=len(pairs.ids)), later]).astype(np.int64)


def by_half(block: Chains, pairs: Pairs, answer: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """How often all texts of each half have the pairs, and if an earlier block has them."""
    parts = [answer[shard] for shard in pairs.run]
    others = joined(parts, 0)[0]
    later_known = np.zeros((2, len(others)), np.int64)
    later_known[:, others > 0] = joined(parts, 1)
    both, later = pair_counts(block, pairs) + [others, later_known[0]]
    return np.stack([both - later, later]), later_known[1]


def pair_totals(notes: pa.Table) -> list[list[bytes]]:
    """For each block's pairs, how often texts of other blocks have them, and of those found there: how often in the later half, and if an earlier block has them."""
    ids, numbers, bounds = asked(notes)
    _, first, number = distinct(ids)
    known = np.ones(len(ids), np.int64)
    known[first] = 0
    others, later = (np.bincount(number, n, len(first)).astype(np.int64)[number] - n for n in numbers)
    found = np.stack([later, known])
    return [[packed(others[start:end]), packed(found[:, start:end][:, others[start:end] > 0])] for start, end in pairwise(bounds)]


# What is known of a word in each half: how many different pairs that begin with it were found once, twice, three, four and more
# times, how often the last were found beyond five times each, and how many different pairs end with it. Most of these are 0.
WORD_FACTS = 7


def word_facts(block: Chains, answer: list[list[bytes]]) -> np.ndarray:
    """The language of each of the block's words, and its facts by those pairs that no earlier block has."""
    table = np.zeros((1 + 2 * WORD_FACTS, len(block.words)), np.int64)
    table[0], facts = block.word_lang, table[1:].reshape(2, WORD_FACTS, -1)
    for pairs in block.pairs(len(answer)):
        found, known = by_half(block, pairs, answer)
        new = known == 0
        first, second = pairs.first[new], pairs.second[new]
        for fact, times in zip(facts, found[:, new]):
            many = times > 4
            for k, words in enumerate([*(first[times == n] for n in range(1, 5)), first[many]]):
                fact[k] += np.bincount(words, minlength=len(block.words))
            fact[5] += np.bincount(first[many], times[many] - 5, len(block.words)).astype(np.int64)
            fact[6] += np.bincount(second[times > 0], minlength=len(block.words))
    return table


def word_totals(notes: pa.Table) -> list[list[bytes]]:
    """For each block's words their facts by all texts, and this shard's part in the sizes of its languages.

    The facts of a word are, in each half, its pairs found once, twice and more often, how often the last were found beyond
    three times each, and the pairs that end with it.
    A language's sizes in each half are its pairs found once to four times, all its different pairs, and its words.
    """
    ids, numbers, bounds = asked(notes)
    langs = [unpacked(data[2])[0] for data in notes.column("data").to_pylist()]
    lang_bounds = np.cumsum([0, *map(len, langs)])
    names, name_number = np.unique(np.concatenate(langs), return_inverse=True)
    words, first, number = distinct(ids)
    facts = np.stack([np.bincount(number, n, len(words)) for n in numbers[1:]]).astype(np.int64).reshape(2, WORD_FACTS, len(words))
    lang = name_number[numbers[0] + np.repeat(lang_bounds[:-1], np.diff(bounds))][first]
    sizes = np.stack([np.bincount(lang, n, len(names)) for half in facts for n in (*half[:4], half[6], half[6] > 0)])
    facts = np.concatenate([[once, twice, three + four + more, four + 2 * more + beyond, kinds] for once, twice, three, four, more, beyond, kinds in facts])
    return [[packed(facts[:, number[start:end]]), packed(sizes[:, name_number[low:high]])] for (start, end), (low, high) in zip(pairwise(bounds), pairwise(lang_bounds))]


def discounts(seen: np.ndarray) -> np.ndarray:
    """What is taken off a count of 1, 2 and more, from the numbers of pairs seen one to four times."""
    once, twice, thrice, four = np.maximum(seen, 1)
    share = once / (once + 2 * twice)
    return np.stack([np.clip(1 - 2 * share * twice / once, 0.1, 0.9), np.clip(2 - 3 * share * thrice / twice, 0.1, 1.8), np.clip(3 - 4 * share * four / thrice, 0.1, 2.7)])


def word_chances(block: Chains, answer: list[list[bytes]], sizes: np.ndarray, off: np.ndarray) -> np.ndarray:
    """By each half of the texts, for each of the block's words: its probability, what discounting leaves to new pairs after it, and their share."""
    chances, start = np.empty((2, 3, len(block.words))), 0
    for part in answer:
        facts = unpacked(part[0])
        end = start + facts.shape[1]
        lang = block.word_lang[start:end]
        for half, (once, twice, more, beyond, kinds) in enumerate(facts.reshape(2, 5, -1)):
            pairs, known = sizes[half, 4:, lang].T
            left, total = (off[half][:, lang] * [once, twice, more]).sum(0), once + 2 * twice + 3 * more + beyond
            # By the different words before it. All unknown words together count as one word more.
            word = np.where(pairs > 0, (np.maximum(kinds - WORD_DISCOUNT, 0) + WORD_DISCOUNT * known / (known + 1)) / pairs, np.nan)
            chances[half, :, start:end] = word, left, np.where(total > 0, left / total, 1.0)
        start = end
    return chances


def surprises(block: Chains, pair_answer: list[list[bytes]], word_answer: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """(surprise, word_surprise) of each text: the mean negative log probability of its words, and the same if none of its pairs had been seen.

    This is an interpolated modified Kneser-Ney model of word pairs. A pair's probability is that of its second word
    times the share that discounting leaves to new pairs after the first; a pair that was seen adds the rest. The half of
    the texts that a text isn't in gives its probabilities, so no text and none of its copies vouch for themselves.
    Without any words in that half, or in the text, the result is NaN.
    """
    rows, judge = len(block.half), 1 - block.half
    alone, seen = np.zeros(rows), np.zeros(rows)
    sizes = sum(unpacked(data[1]) for data in word_answer).reshape(2, 6, -1)
    off = np.stack([discounts(size[:4]) for size in sizes])
    with np.errstate(divide="ignore", invalid="ignore"):
        chances = word_chances(block, word_answer, sizes, off)
        for pairs in block.pairs(len(pair_answer)):
            found, _ = by_half(block, pairs, pair_answer)
            both = (found[0] > 0) & (found[1] > 0)
            more = np.zeros(found.shape)
            first, second, lang = pairs.first[both], pairs.second[both], block.word_lang[pairs.first[both]]
            for half, times in enumerate(found[:, both]):
                rest = times - off[half, np.clip(times, 1, 3) - 1, lang]
                more[half, both] = np.log1p(rest / (chances[half, 1, first] * chances[half, 0, second]))
            seen += np.bincount(pairs.owners, more[judge[pairs.owners], pairs.number], rows)
        single = np.log(chances[:, 0]) + np.log(chances[:, 2])
        words = np.zeros(rows)
        for part in block.parts:
            alone += np.bincount(part.owners, single[judge[part.owners], part.number], rows)
            words += np.bincount(part.owners, minlength=rows)
        return -(alone + seen) / words, -alone / words


def _repeats(owners: np.ndarray, hashes: np.ndarray, later_only: bool) -> np.ndarray:
    """Which items equal another item of the same text; of equal ones, the first doesn't count if ``later_only``."""
    keys = mix(hashes + mix(owners.astype(np.uint64) + np.uint64(1)))
    order = sort_order(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = True
    if not later_only:
        found[order[:-1][same]] = True
    return found


def text_counts(texts: Texts) -> dict[str, np.ndarray]:
    """Per text: words, characters in words, symbols, repeated lines, and words in repeated three-word windows."""
    data, bounds, rows = texts.data, texts.bounds, len(texts)
    within = lambda marked: np.diff(np.concatenate([[0], np.cumsum(marked)])[bounds])
    found = words(texts)
    owners = np.repeat(np.arange(rows), np.diff(found.bounds))
    windows = gram_hash(found.hashes, 3)
    inside = np.flatnonzero(owners[: len(windows)] == owners[len(owners) - len(windows) :])
    again = inside[_repeats(owners[inside], windows[inside], later_only=False)]
    covered = np.zeros(len(owners), bool)
    for n in range(3):
        covered[again + n] = True

    starts = np.unique(np.concatenate([bounds[:-1], np.flatnonzero(data == 0x0A) + 1]))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))
    ends = ends - ((data[ends - 1] == 0x0A) if len(ends) else 0)
    filled = np.searchsorted(found.starts, ends) > np.searchsorted(found.starts, starts)
    starts, ends = starts[filled], ends[filled]
    lines = np.searchsorted(bounds, starts, "right") - 1
    repeated = _repeats(lines, span_hash(texts.running, starts, ends), later_only=True)
    return {
        "n_words": np.diff(found.bounds),
        "word_chars": within(~SPACE[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": within(_SYMBOL[data]),
        "n_dup_lines": np.bincount(lines[repeated], minlength=rows),
        "n_repeat_words": np.bincount(owners[covered], minlength=rows),
    }


COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def measure(documents: DataFrame, block_bytes: int = BLOCK_BYTES, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """(doc_id, lang, counts, surprise, word_surprise) for each document.

    The word pairs of all texts are counted, by language, and nothing that grows with the texts is held in one place.
    Blocks of documents ask first how often others have their pairs, then what all pairs tell of their words.
    """
    rows = rows_in_order(documents)
    measured = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, lang string, {COUNTS}, surprise double, word_surprise double"
    shards = int((documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // shard_bytes) + 1

    def ask_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for place, here in blocks(batches, block_bytes):
            block = chains(here)
            for pairs in block.pairs(shards):
                yield questions(place, pairs.ids, pair_counts(block, pairs), pairs.run, shards)

    def ask_words(place: tuple[int, int], here: pa.Table, pairs: list[list[bytes]]) -> pa.Table:
        block = chains(here)
        return pa.Table.from_batches([questions(place, block.words, word_facts(block, pairs), range(shards), shards, packed(block.langs))])

    def score(_: tuple[int, int], here: pa.Table, pairs: list[list[bytes]], words: list[list[bytes]]) -> pa.Table:
        unusual = surprises(chains(here), pairs, words)
        counts = [text_counts(texts) for texts in block_texts(here)]
        columns = {name: np.concatenate([part[name] for part in counts]).astype(np.int64) for name in counts[0]}
        columns |= {name: pa.array(values, from_pandas=True) for name, values in zip(("surprise", "word_surprise"), unusual)}
        return pa.table({"doc_id": here.column("doc_id"), "lang": here.column("lang"), **columns})

    pairs = answers(rows.mapInArrow(ask_pairs, NOTE), pair_totals)
    words = answers(with_answers(rows, block_bytes, [pairs], ask_words, NOTE), word_totals)
    return with_answers(rows, block_bytes, [pairs, words], score, measured)


def judge_quality(documents: DataFrame, width: float = WIDTH) -> DataFrame:
    """Per document: the counts, its perplexity, ``base_failed`` and ``kept``.

    Fewer than 50 words, or more than half of them in repeated three-word windows, fail at once. Of the others, a text
    is rejected if it is an outlier of its language: if the log of its perplexity lies more than ``width`` spreads above
    the median, or its ``word_surprise`` as far below. The lower limit leaves out which pairs were seen, since these
    only tell that a text resembles others. A spread is the distance between the quartiles over 1.35. The model counts the word pairs of all texts, by language;
    a null language is one of its own. Null and empty texts have no words. Repeated rows count each.
    """
    spark = documents.sparkSession
    path = fresh_dir(spark, "text-quality")
    measured = measure(documents)
    measured.write.parquet(path)
    measured = spark.read.schema(measured.schema).parquet(path).withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))

    quarters = lambda name: F.percentile_approx(name, [0.25, 0.5, 0.75], 10_000)
    reach = lambda q: F.lit(width) * F.greatest((q[2] - q[0]) / 1.35, F.lit(0.02))
    bands = measured.filter("NOT base_failed").groupBy("lang").agg(quarters("surprise").alias("q"), quarters("word_surprise").alias("w"))
    bands = bands.select("lang", (F.col("w")[1] - reach(F.col("w"))).alias("low"), (F.col("q")[1] + reach(F.col("q"))).alias("high"))
    usual = F.coalesce((F.col("surprise") <= F.col("high")) & (F.col("word_surprise") >= F.col("low")), F.lit(True))
    # One small row per language.
    return measured.join(F.broadcast(bands), "lang", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & usual).alias("kept"), F.exp("surprise").alias("perplexity")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality verdict on each document."""
    return judge_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"))
