"""Toxic documents, found by words that resemble insults in labelled texts."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.text_arrays import Texts, Words, mix, ranges, slices, words

# Most labelled documents that a model is fitted on; more are sampled evenly.
TRAINING_DOCUMENTS = 8000
LANDMARKS = 400
# Bytes of text looked at together; the letter subsequences of their words take some hundred times as much.
SCORED_BYTES = 1 << 19
FEATURES = 1 << 18
DECAY = 0.6
# Three letters of a word in order, spread over at most five places.
_PATTERNS = [(a, b) for b in range(2, 5) for a in range(1, b)]
_PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() and chr(b) not in " \t\n\x0b\x0c\r" for b in range(256)])


def plain_letters(column: pa.Array) -> Iterator[Texts]:
    """Texts in lower case, without punctuation, and with single spaced letters pushed together: ``i.d i o-t`` reads ``idiot``."""
    for at in range(0, len(column), 500):
        for texts in slices(pc.utf8_lower(column.slice(at, 500).cast(pa.large_string())), SCORED_BYTES):
            for _ in range(2):
                drop = _PUNCTUATION[texts.data]
                if not drop.any():
                    found = words(texts)
                    single = found.ends - found.starts == 1
                    pairs = np.flatnonzero(single[:-1] & single[1:] & (found.starts[1:] == found.ends[:-1] + 1))
                    drop[found.ends[pairs]] = True
                kept = np.append(0, np.cumsum(~drop))
                texts = Texts(texts.first_row, texts.data[~drop], kept[texts.bounds])
            yield Texts(at + texts.first_row, texts.data, texts.bounds)


@dataclass
class SubsequenceFeatures:
    """The gap-weighted subsequences of some words: the kernel of two words is the dot product of their unit vectors."""

    word: np.ndarray
    feature: np.ndarray
    weight: np.ndarray
    count: int

    @classmethod
    def of(cls, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> SubsequenceFeatures:
        sizes = ends - starts + 1  # with a mark for the start of the word
        letters = np.zeros(sizes.sum() + 4, np.uint64)
        places = ranges(starts - 1, sizes)
        first = np.cumsum(sizes) - sizes
        letters[: len(places)] = data[np.maximum(places, 0)]
        letters[first] = 256
        owner, rest = np.repeat(np.arange(len(sizes)), sizes), np.repeat(first + sizes, sizes) - np.arange(sizes.sum())
        parts = []
        for a, b in _PATTERNS:
            at = np.flatnonzero(rest > b)
            code = (letters[at] * np.uint64(512) + letters[at + a]) * np.uint64(512) + letters[at + b]
            parts.append((owner[at].astype(np.int32), (mix(code) % np.uint64(FEATURES)).astype(np.int32), np.full(len(at), DECAY ** (b - 2), np.float32)))
        word, feature, weight = (np.concatenate(p) for p in zip(*parts))
        norm = np.sqrt(np.bincount(word, weight**2, minlength=len(sizes)))
        return cls(word, feature, weight / np.maximum(norm, 1e-9).astype(np.float32)[word], len(sizes))

    def dot(self, table: np.ndarray) -> np.ndarray:
        """Each word's product with one vector of features."""
        return np.bincount(self.word, self.weight * table[self.feature], minlength=self.count)

    def vector(self, n: int) -> np.ndarray:
        own = self.word == n
        return np.bincount(self.feature[own], self.weight[own], minlength=FEATURES)


@dataclass
class ToxicityModel:
    """A weight for each letter subsequence, and how a document's words decide."""

    table: np.ndarray
    offset: float
    decision: np.ndarray

    def evidence(self, texts: Texts) -> np.ndarray:
        """Per text: the most toxic word's margin, and the number and share of words with a positive one."""
        found = words(texts)
        margins = _word_margins(texts.data, found, self.table, self.offset)
        owner = np.repeat(np.arange(len(texts)), np.diff(found.bounds))
        highest = np.full(len(texts), -1.0)
        np.maximum.at(highest, owner, np.clip(margins, -1, 1.5))
        toxic = np.bincount(owner, margins > 0, minlength=len(texts))
        return np.stack([highest, np.log1p(toxic), np.log((toxic + 0.1) / (np.diff(found.bounds) + 10))], 1)

    def scores(self, texts: Texts) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.evidence(texts) @ self.decision[1:] + self.decision[0])))


def _word_margins(data: np.ndarray, found: Words, table: np.ndarray, offset: float) -> np.ndarray:
    codes, unique = pd.factorize(found.hashes)
    first = np.zeros(len(unique), np.int64)
    first[codes[::-1]] = np.arange(len(codes))[::-1]
    return (SubsequenceFeatures.of(data, found.starts[first], found.ends[first]).dot(table) + offset)[codes] if len(codes) else np.zeros(0)


def _svm(points: np.ndarray, sign: np.ndarray, weight: np.ndarray, rounds: int = 300) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton steps on the violating points. The last column is 1."""
    plane = np.zeros(points.shape[1])
    for _ in range(rounds):
        square, pulled = 1e-2 * np.eye(len(plane)), np.zeros(len(plane))
        for at in range(0, len(points), 2000):
            block, side, pull = points[at : at + 2000].astype(float), sign[at : at + 2000], weight[at : at + 2000]
            pull = pull * (side * (block @ plane) < 1)
            square += block.T @ (block * pull[:, None])
            pulled += block.T @ (pull * side)
        new = np.linalg.solve(square, pulled)
        if np.allclose(new, plane, atol=1e-6):
            break
        plane = new
    return plane


def _logistic(points: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, lightly held towards zero."""
    points = np.hstack([np.ones((len(points), 1)), points])
    weights = np.zeros(points.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(points @ weights, -30, 30)))
        slope = points.T @ (label - chance) - 0.05 * weights
        weights += np.linalg.solve(points.T @ (points * (chance * (1 - chance))[:, None]) + 0.05 * np.eye(len(weights)), slope)
    return weights


def fit_toxicity(texts: list[str] | pa.Array, toxic: list[int] | pa.Array, seed: int = 0) -> ToxicityModel:
    """Fit the classifier on labelled texts.

    The sentences of half of the texts give the words that stand mostly in toxic ones; a support vector machine parts them
    from the other words. Its kernel compares letter subsequences with gaps, through Nystroem landmarks: words of both
    kinds. As the kernel is a product of features, the machine becomes one weight per subsequence. The other half of the
    texts shows how a document's words decide. Without labels, no text counts as toxic.
    """
    label = np.array(toxic, np.int64)
    half = np.random.default_rng(seed).permutation(len(label)) % 2 == 0
    parts = list(plain_letters(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())))
    data = np.concatenate([part.data for part in parts] or [np.zeros(0, np.uint8)])
    tallies, shift = [np.zeros((5, 0), np.int64)], 0
    for part in parts:
        found = words(part)
        owner = part.first_row + np.repeat(np.arange(len(part)), np.diff(found.bounds))
        _, once = np.unique(mix(found.hashes + mix(owner.astype(np.uint64) + np.uint64(1))), return_index=True)  # a word counts once per text
        codes, unique = pd.factorize(found.hashes[once])
        first = np.zeros(len(unique), np.int64)
        first[codes[::-1]] = once[::-1]
        bad, good = (np.bincount(codes, half[owner[once]] & (label[owner[once]] == kind), minlength=len(unique)) for kind in (1, 0))
        tallies.append(np.stack([unique.view(np.int64), bad.astype(np.int64), good.astype(np.int64), found.starts[first] + shift, found.ends[first] + shift]))
        shift += len(part.data)
    tallies = np.concatenate(tallies, 1)
    hashes, bad, good, starts, ends = tallies
    codes, unique = pd.factorize(hashes)
    bad, good = (np.bincount(codes, found, minlength=len(unique)) for found in (bad, good))
    first = np.zeros(len(unique), np.int64)
    first[codes[::-1]] = np.arange(len(codes))[::-1]
    starts, ends = starts[first], ends[first]
    del tallies, hashes, codes, unique, first  # these have a row for each word of each text
    insult = np.flatnonzero((bad >= 3) & (bad >= 4 * good))
    usual = np.flatnonzero((good > 0) & (bad < 2 * good))
    prior = np.array([np.log((label.sum() + 0.5) / (len(label) - label.sum() + 1)), 0, 0, 0])
    if not len(insult) or not len(usual):
        return ToxicityModel(np.zeros(FEATURES, np.float32), -1.0, prior)

    rng = np.random.default_rng(seed)
    usual = rng.choice(usual, min(len(usual), 20_000), replace=False)
    marks = np.concatenate([insult[np.argsort(-bad[insult])][: LANDMARKS // 2], usual[: LANDMARKS // 2]])
    sample = np.concatenate([insult, usual])
    span = lambda chosen: (starts[chosen], ends[chosen])
    landmarks, points = SubsequenceFeatures.of(data, *span(marks)), SubsequenceFeatures.of(data, *span(sample))
    among, near = np.empty((len(marks), len(marks))), np.ones((len(sample), len(marks) + 1), np.float32)
    for n in range(len(marks)):
        vector = landmarks.vector(n)
        among[:, n], near[:, n] = landmarks.dot(vector), points.dot(vector)
    values, basis = np.linalg.eigh(among)
    root = basis[:, values > 1e-6] / np.sqrt(values[values > 1e-6])
    root = np.block([[root, np.zeros((len(root), 1))], [np.zeros((1, root.shape[1])), np.ones((1, 1))]])
    near = near @ root.astype(np.float32)
    sign = np.where(np.arange(len(sample)) < len(insult), 1.0, -1.0)
    plane = _svm(near, sign, np.where(sign > 0, len(usual) / len(insult) / 4, 1.0))
    table = np.zeros(FEATURES)
    for n, share in enumerate((root @ plane)[:-1]):
        table += share * landmarks.vector(n)
    del near, points
    model = ToxicityModel(table.astype(np.float32), float(plane[-1]), prior)
    model.decision = _logistic(np.concatenate([model.evidence(part) for part in parts])[~half], label[~half])
    return model


def train_toxicity(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit on at most ``most`` labelled documents, chosen by a hash of their ids. Null labels are left out.

    One task fits the model, so that the texts don't pass through the driver.
    """
    chosen = labels.filter("toxic IS NOT NULL").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").repartition(1).sortWithinPartitions("doc_id")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic = zip((pa.array([], pa.string()), pa.array([], pa.int64())), *((b.column("text"), b.column("toxic").cast(pa.int64())) for b in batches))
        model = fit_toxicity(pa.concat_arrays(texts), pa.concat_arrays(toxic))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    found = rows.select("text", "toxic").mapInArrow(fit, "model binary").first()
    return pickle.loads(found[0]) if found else fit_toxicity([], [])


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with ``toxicity``: the chance from 0 to 1 that the text is toxic. Null texts are empty; a column of that name is replaced."""
    documents = documents.drop("toxicity")
    shared = documents.sparkSession.sparkContext.broadcast(model)  # 1 MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.scores(texts) for texts in plain_letters(batch.column("text"))]
            yield batch.append_column("toxicity", pa.array(np.concatenate([*scores, np.zeros(0)])))

    return documents.mapInArrow(run, documents.withColumn("toxicity", F.lit(0.0)).schema)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A fifth of the documents, by a checksum of the id, that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of each document, by a model that learned from the labels outside the held-out fifth."""
    documents, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    model = train_toxicity(documents, labels.filter(~held_out()))
    scored = score_toxicity(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
