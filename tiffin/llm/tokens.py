"""Token ids of whole corpora: every distinct word is encoded once per worker."""

from __future__ import annotations

import os
import re

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tiffin.llm.text_arrays import Texts, ranges, running_hash, span_hash

# A worker forgets its words beyond this number, which take about 100 MB.
KNOWN_WORDS = 2_000_000


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def shared_definition(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """The tokenizer's definition (a file of a few megabytes), sent to the executors, which need no copy of the file."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


_ALNUM = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
_OTHER = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
# First bytes of characters that surely aren't white space; some white space starts with C2, E1, E2 or E3.
_SOLID = np.array([b not in (0x20, *range(0x09, 0x0E), *range(0x1C, 0x20), 0xC2, 0xE1, 0xE2, 0xE3) for b in range(256)])
_ONE_WORD = re.compile("[ ]?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def cuts(texts: Texts) -> np.ndarray:
    """Places where a byte-level tokenizer surely begins a new word, so that each part can be encoded alone.

    These are the starts of texts, a space before anything but white space, and the end of a run of ASCII letters or
    digits at another ASCII character.
    """
    data, inner = texts.data, np.zeros(len(texts.data), bool)
    inner[:-1] = (data[:-1] == 0x20) & _SOLID[data[1:]]
    inner[texts.bounds[1:][np.diff(texts.bounds) > 0] - 1] = False
    inner[1:] |= _ALNUM[data[:-1]] & _OTHER[data[1:]]
    inner[texts.bounds[:-1][np.diff(texts.bounds) > 0]] = True
    return np.flatnonzero(inner)


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


class CorpusEncoder:
    """Encodes slices of texts with a byte-level BPE tokenizer, to the ids that it gives for each text alone."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.letters = _byte_letters()
        self._forget()

    def _forget(self) -> None:
        """Known parts by sorted hash, and where in the pool their ids are."""
        self.hashes, self.firsts, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def _encode(self, part: str) -> list[int]:
        if _ONE_WORD.fullmatch(part):  # needs no splitting
            return [t.id for t in self.tokenizer.model.tokenize(part.encode().decode("latin-1").translate(self.letters))]
        return self.tokenizer.encode(part, add_special_tokens=False).ids

    def _learn(self, hashes: np.ndarray, parts: list[str]) -> None:
        ids = [self._encode(part) for part in parts]
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        firsts = len(self.pool) + np.cumsum(counts) - counts
        self.pool = np.concatenate([self.pool, np.fromiter((i for part in ids for i in part), np.uint32, counts.sum())])
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        self.hashes = np.insert(self.hashes, at, hashes[order])
        self.firsts = np.insert(self.firsts, at, firsts[order])
        self.counts = np.insert(self.counts, at, counts[order])

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the slice, and the bounds of each text's ids."""
        if not len(texts.data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        if len(self.hashes) > KNOWN_WORDS:
            self._forget()
        starts = cuts(texts)
        ends = np.append(starts[1:], len(texts.data))
        codes, unique = pd.factorize(span_hash(running_hash(texts.data), starts, ends))
        at = np.searchsorted(self.hashes, unique)
        new = np.flatnonzero(np.append(self.hashes, np.uint64(0))[at] != unique) if len(self.hashes) else np.arange(len(unique))
        if len(new):
            first = np.zeros(len(unique), np.int64)
            first[codes[::-1]] = np.arange(len(codes))[::-1]
            raw = texts.data.tobytes()
            self._learn(unique[new], [raw[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            at = np.searchsorted(self.hashes, unique)
        counts = self.counts[at][codes]
        bounds = np.append(0, np.cumsum(counts))[np.searchsorted(starts, texts.bounds)]
        return self.pool[ranges(self.firsts[at][codes], counts)], bounds
