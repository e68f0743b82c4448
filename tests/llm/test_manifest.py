"""Manifests against hash trees built in plain Python over made-up rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tiffin.llm import manifest
from tiffin.llm.manifest import folded, row_digest, with_proofs
from tiffin.session import fresh_dir

sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


def top(nodes, fanout):
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[n : n + fanout])) for n in range(0, len(nodes), fanout)]
    return nodes[0]


@pytest.mark.parametrize("fanout,leaves", [(2, 1024), (2, 4), (3, 9), (16, 16)])
def test_trees_and_proofs(spark, monkeypatch, fanout, leaves):
    monkeypatch.setattr(manifest, "RECORD_LEAVES", leaves)  # small records take several passes
    sizes = {None: 1, "é": 2, "en": 150, "de": 37, "": 5, "same": 64}
    rows = [(n if lang != "same" else None, lang, f"text {n}" if lang != "same" else "x", n) for lang, size in sizes.items() for n in range(size)]
    table = spark.createDataFrame(rows, "id long, lang string, text string, `rank` long").repartition(7)
    table = table.withColumn("digest", row_digest(["id", "lang", "text"])).withColumn("path", F.lit("old"))
    got = with_proofs(table, "lang", "id", fresh_dir(spark, "test-manifest"), fanout)
    got = got.withColumns({"found": folded("digest", "path"), "wrong": folded(F.sha2("text", 256), "path")}).collect()
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r: sha("".join(map(field, r[:3])))
    trees = {lang: top([leaf(r) for r in rows if r[1] == lang], fanout) for lang in sizes}
    root = top([trees[lang] for lang in sorted(trees, key=lambda v: (v is not None, (v or "").encode()))], fanout)
    assert sorted(map(repr, [(r.id, r.lang, r.text, r["rank"]) for r in got])) == sorted(map(repr, rows))
    for r in got:
        assert (r.digest, r.subroot, r.root, r.found) == (leaf((r.id, r.lang, r.text)), trees[r.lang], root, root) and r.wrong != root


def test_few_rows(spark):
    table = spark.createDataFrame([(1, None, "a")], "id long, lang string, text string").withColumn("digest", row_digest(["id", "text"]))
    one = with_proofs(table, "lang", "id", fresh_dir(spark, "test-manifest")).collect()
    assert [(r.root, r.subroot, r.path) for r in one] == [(r.digest, r.digest, []) for r in one] and len(one) == 1
    assert with_proofs(table.limit(0), "lang", "id", fresh_dir(spark, "test-manifest")).count() == 0
