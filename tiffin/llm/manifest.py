"""A dataset's manifest as hash trees: one digest vouches for all rows, and a short proof for each of them.

The rows of a tree are its leaves, in order. Every ``fanout`` neighbours are hashed together, level by level, until one
digest is left; the digests of all trees make one more tree, whose root stands for the dataset. The manifest keeps records
that lead from a digest to its descendants some levels below. A proof descends from the root through these records, by the
digits of the leaf's rank, and collects what it leaves aside on either side.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The most leaves under one record. A record has as many digests of 64 characters.
RECORD_LEAVES = 1024

PATH = "array<struct<left:string,right:string>>"
_PATH = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of a row: each value as its number of UTF-8 bytes, a colon and its text, or ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def levels(digests: list[str], fanout: int, height: int) -> list[list[str]]:
    """The digests and ``height`` levels above them; the last run of a level may be short."""
    out = [digests]
    for _ in range(height):
        below = out[-1]
        out.append([hashlib.sha256("".join(below[n : n + fanout]).encode()).hexdigest() for n in range(0, len(below), fanout)])
    return out


def aside(tree: list[list[str]], leaf: int, fanout: int) -> list[dict[str, str]]:
    """The digests left and right of the way from a leaf to the top, level by level."""
    path = []
    for level in tree[:-1]:
        first = leaf - leaf % fanout
        path.append({"left": "".join(level[first:leaf]), "right": "".join(level[leaf + 1 : first + fanout])})
        leaf //= fanout
    return path


def folded(leaf: Column | str, path: Column | str) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf, lambda node, step: F.sha2(F.concat(step.left, node, step.right), 256))


def _ranked(rows: DataFrame, folder: str) -> DataFrame:
    """``rows`` with their rank in their tree and its number of rows; the order of equal keys is that of their digests.

    A tree of any size is spread over all tasks: rows are sorted by ranges, and ranks continue from range to range.
    """
    order = [F.col("tree"), F.col("key"), F.col("digest")]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()).write.parquet(folder)
    placed = rows.sparkSession.read.parquet(folder).withColumn("_part", F.shiftright("_at", 33))
    parts = placed.groupBy("tree", "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy("tree")
    before = F.sum("_rows").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("tree", "_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_rows").over(whole).alias("size"))
    return placed.join(parts, ["tree", "_part"]).withColumn("rank", F.col("_at") + F.col("_shift")).drop("_part", "_at", "_shift")


@dataclass
class Trees:
    """Hash trees over ranked leaves: the records of each pass from the leaves up, and the root of each tree."""

    leaves: DataFrame
    passes: list[DataFrame]
    roots: DataFrame
    fanout: int
    depth: int


def plant(rows: DataFrame, folder: str, fanout: int = 2) -> Trees:
    """Hash trees over ``rows`` (tree, key, digest, kept), with all tables under the new folder ``folder``.

    The leaves of a tree ascend by ``key``; ``tree`` may not be null, and ``kept`` stays with the leaf. A pass makes one record of up to RECORD_LEAVES nodes,
    so a billion leaves take three passes. A tree of one leaf has that leaf as its root; no rows give no trees.
    """
    spark, depth = rows.sparkSession, 1
    while fanout ** (depth + 1) <= RECORD_LEAVES:
        depth += 1
    span = fanout**depth

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tops = []
            for size, children in zip(batch.column("size").to_pylist(), batch.column("children").to_pylist()):
                height = depth
                if size <= span:
                    height = next(h for h in range(depth + 1) if fanout**h >= size)
                tops.append(levels(children, fanout, height)[-1][0])
            yield batch.append_column("digest", pa.array(tops, pa.string()))

    leaves = _ranked(rows, f"{folder}/leaves")
    nodes, passes, roots = leaves, [], []
    while True:
        runs = nodes.groupBy("tree", "size", F.floor(F.col("rank") / span).alias("rank")).agg(F.sort_array(F.collect_list(F.struct("rank", "digest"))).alias("c"))
        runs = runs.select("tree", "size", "rank", F.col("c.digest").alias("children"))
        path = f"{folder}/records/{len(passes)}"
        runs.mapInArrow(records, "tree string, size long, rank long, children array<string>, digest string").write.parquet(path)
        passes.append(spark.read.parquet(path))
        roots.append(passes[-1].where(F.col("size") <= span).select("tree", "digest", F.lit(len(passes)).alias("passes")))
        nodes = passes[-1].where(F.col("size") > span).select("tree", F.ceil(F.col("size") / span).alias("size"), "rank", "digest")
        if nodes.isEmpty():
            break
    top = roots[0]
    for more in roots[1:]:
        top = top.union(more)
    return Trees(leaves, passes, top, fanout, depth)


def descend(trees: Trees, paths: DataFrame) -> DataFrame:
    """The leaves with ``path``, the digests beside the way from each of them to the top, from the leaf up.

    ``paths`` (tree, path) says how to go on from each tree's root. Each pass takes the records of the digests that the
    one before it reached, so that ways are found once for all leaves that share them.
    """
    fanout, span = trees.fanout, trees.fanout**trees.depth
    starts = trees.roots.join(paths, "tree")
    reached = None
    for number in range(len(trees.passes), 0, -1):
        here = starts.where(F.col("passes") == number).select("tree", F.lit(0).cast("long").alias("rank"), "digest", "path")
        here = here if reached is None else here.union(reached)
        # Equal runs of nodes have equal digests, so one record does for all of them.
        store = trees.passes[number - 1].select("digest", "children", "size").dropDuplicates(["digest"])
        opened = here.join(store, "digest").select("tree", "rank", "children", "size", "path")
        if number > 1:
            reached = _steps(opened.withColumn("rows", F.expr("transform(children, (c, n) -> struct(n as at, c as digest))")), fanout, span).select(
                "tree", (F.col("rank") * span + F.col("row.at")).alias("rank"), F.col("row.digest").alias("digest"), "path")
    row = F.struct((F.col("rank") % span).cast("int").alias("at"), "digest", "kept")
    asked = trees.leaves.groupBy("tree", F.floor(F.col("rank") / span).alias("rank")).agg(F.collect_list(row).alias("rows"))
    return _steps(opened.join(asked, ["tree", "rank"]), fanout, span).select("tree", "row.digest", "row.kept", "path")


def _steps(opened: DataFrame, fanout: int, span: int) -> DataFrame:
    """For each of ``rows`` under a record, the way up from its place ``at`` there, followed by the record's own."""

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                tree, rank, children, size, path = (batch.column(c)[n].as_py() for c in ("tree", "rank", "children", "size", "path"))
                height = 0
                while fanout**height < min(size, span):
                    height += 1
                known, rows = levels(children, fanout, height), batch.column("rows")[n].values
                ways = [aside(known, at, fanout) + path for at in rows.field("at").to_pylist()]
                columns = [pa.repeat(tree, len(rows)), pa.repeat(pa.scalar(rank, pa.int64()), len(rows)), rows, pa.array(ways, _PATH)]
                yield pa.RecordBatch.from_arrays(columns, names=["tree", "rank", "row", "path"])

    opened = opened.select("tree", "rank", "children", "size", "path", "rows")
    row = T.StructField("row", opened.schema["rows"].dataType.elementType)
    return opened.mapInArrow(steps, T.StructType([opened.schema["tree"], opened.schema["rank"], row, opened.schema["path"]]))


def with_proofs(rows: DataFrame, tree: str, order: str, folder: str, fanout: int = 2) -> DataFrame:
    """``rows``, which have a ``digest`` each, with ``subroot``, ``root`` and the ``path`` that ``folded`` takes.

    One tree for each value of the text column ``tree``, null first and then by bytes; leaves ascend by ``order``, nulls
    first, and equal keys by their digests, so repeated rows are leaves of their own. Existing columns of the new names
    are replaced, all others kept. No rows give an empty table. ``folder`` must be new; the manifest's tables stay there.
    """
    kept = rows.drop("subroot", "root", "path")
    name = F.coalesce(F.concat(F.lit("="), F.col(tree)), F.lit(""))
    trees = plant(kept.select(name.alias("tree"), F.col(order).alias("key"), "digest", F.struct(*[F.col(f"`{c}`") for c in kept.columns]).alias("kept")), f"{folder}/rows", fanout)
    above = plant(trees.roots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", F.col("tree").alias("kept")), f"{folder}/trees", fanout)
    end = rows.sparkSession.range(1).select(F.lit("").alias("tree"), F.array().cast(PATH).alias("path"))
    subroots = descend(above, end).select(F.col("kept").alias("tree"), F.col("digest").alias("subroot"), folded("digest", "path").alias("root"), "path")
    subroots.write.parquet(f"{folder}/subroots")
    subroots = rows.sparkSession.read.parquet(f"{folder}/subroots")
    return descend(trees, subroots.select("tree", "path")).join(subroots.drop("path"), "tree").select("kept.*", "subroot", "root", "path")
