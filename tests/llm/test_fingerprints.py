"""Fingerprints against the phrases that texts really share; all texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tiffin.llm.fingerprints import likeness, phrase_names, with_fingerprints
from tiffin.llm.text_arrays import slices


def prose(seed, words):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice("abcdefghijklmnopqrstuvwxyzé") for _ in range(rnd.randint(2, 9))) for _ in range(words))


def phrases(texts, level):
    found = [set() for _ in texts]
    for part in slices(pa.array(texts)):
        for at, names, numbers in phrase_names(part):
            if at == level:
                for name, number in zip(names.tolist(), numbers.tolist()):
                    found[part.first_row + number].add(name)
    return found


@pytest.mark.parametrize("level", [1, 2, 3, 4])
def test_equal_passages_share_phrases_at_any_offset(level):
    passage = prose(1, 400)
    texts = [passage, "x" + passage, prose(2, 37) + passage + prose(3, 11), prose(4, 400)]
    alone, shifted, inside, other = phrases(texts, level)
    edges = 12  # phrases near the ends of the passage may be cut differently
    assert len(alone - shifted) <= edges and len(alone - inside) <= edges
    assert len(alone & other) < len(alone) / 2


def test_texts_beside_each_other_do_not_matter():
    texts = ["", "a", "aa", "é" * 9, "z" * 5000, "ab" * 700, prose(5, 3), prose(6, 900), "", " \n"]
    together = [phrases(texts, level) for level in (1, 2, 3)]
    for n, text in enumerate(texts):
        assert [found[n] for found in together] == [phrases([text], level)[0] for level in (1, 2, 3)]


def test_fingerprints_and_likeness(spark):
    long, short = prose(7, 800), prose(8, 9)
    half = len(long) // 2
    pairs = [(long, long), (long, long[:half] + prose(9, 400)), (long, prose(10, 800)), (short, short + "!"), (None, ""),
             ("", short), ("a", "b"), (long, short), (long, long + "."), (long, long)]
    rows = spark.createDataFrame([(n, *pair, "old") for n, pair in enumerate(pairs)], "doc_id long, text string, other string, a string")
    found = with_fingerprints(rows, {"text": "a", "other": "b"}).withColumn("like", likeness("a", "b")).orderBy("doc_id").collect()
    assert [r.text for r in found] == [a for a, _ in pairs]
    assert found[0].a == found[0].b == found[9].a and found[8].a != found[8].b and found[4].a == found[4].b == ""
    like = np.array([r.like for r in found])
    assert like[0] == like[4] == like[9] == 1 and 0.4 < like[1] < 0.7 and like[2] < 0.1 and like[3] > 0.6
    assert like[5] == like[6] == 0 and like[7] < 0.1 and 0.9 < like[8] < 1
    assert with_fingerprints(rows.limit(0), {"text": "a"}).count() == 0
