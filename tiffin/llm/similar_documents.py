"""Groups of documents whose sets of word shingles are nearly equal, by an exact Jaccard similarity join."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.llm.components import connected_components
from tiffin.llm.text_arrays import Texts, gram_hash, mix, slices, whole_groups, words
from tiffin.session import fresh_dir

SHINGLE_WORDS = 5
# Similarity as a whole percentage, so that the threshold is compared exactly.
PERCENT = 80
# A shingle in this share of the documents is common. Which shingles are common changes the work, never the result.
COMMON_SHARE = 1 / 1000
# Shingles that meet in one task when a family of similar documents is compared.
FAMILY_SHINGLES = 2_000_000
# Documents with a common shingle that meet in one task when candidates are searched.
SHARD_DOCUMENTS = 20_000
# Documents of a group that is too large for one task which all its tasks see.
PIVOTS = 8
LEAF = 32


def shingle_sets(texts: Texts) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; with fewer words than a shingle, all of them are one."""
    found = words(texts.lowered())
    grams, sets = gram_hash(found.hashes, SHINGLE_WORDS), []
    for start, end in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist()):
        if end - start >= SHINGLE_WORDS:
            hashes = np.sort(grams[start : end - SHINGLE_WORDS + 1])
            sets.append(hashes[np.append(True, hashes[1:] != hashes[:-1])])
        else:
            sets.append(gram_hash(found.hashes[start:end], end - start) + np.uint64(end - start) if end > start else grams[:0])
    return sets


def least_overlap(one: np.ndarray | int, other: np.ndarray | int) -> np.ndarray | int:
    """The fewest common shingles with which two sets of these sizes are similar."""
    return -(-PERCENT * (one + other) // (100 + PERCENT))


def group_counts(shingles: np.ndarray) -> np.ndarray:
    """How many shingles fall into each group of hashes. The groups grow with the set, in powers of two, to hold 4 to 8 on average."""
    groups = 32 << max(0, int(len(shingles) // 256).bit_length())
    return np.minimum(np.bincount((shingles & np.uint64(groups - 1)).astype(np.int64), minlength=groups), 255).astype(np.uint8)


def _common_shingles(documents: DataFrame) -> np.ndarray:
    """Sorted hashes of shingles that occur in more than ``COMMON_SHARE`` of the documents: at most 1,000 times the mean set size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                hashes, counts = np.unique(np.concatenate(shingle_sets(texts)), return_counts=True)
                often = counts > max(2, COMMON_SHARE * len(texts))
                yield pa.RecordBatch.from_arrays([pa.array(hashes[often].view(np.int64)), pa.array(counts[often])], ["shingle", "found"])

    counted = documents.select("text").mapInArrow(count, "shingle long, found long")
    least = max(10, COMMON_SHARE * documents.count())
    common = counted.groupBy("shingle").agg(F.sum("found").alias("found")).filter(F.col("found") > least).select("shingle").toPandas()
    return np.sort(common["shingle"].to_numpy(np.int64).view(np.uint64))


def _signatures(documents: DataFrame, common: np.ndarray) -> DataFrame:
    """Per document: set size, fingerprint of the set, group counts, and the first shingles in an order that has common ones last.

    Two similar sets always share one of these first shingles, whatever the order is.
    """
    shared = documents.sparkSession.sparkContext.broadcast(common)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = np.append(shared.value, np.uint64(2**64 - 1))
        for batch in batches:
            for texts in slices(batch.column("text")):
                sets = shingle_sets(texts)
                sizes = [len(s) for s in sets]
                prints = [int(np.sum(mix(s + np.uint64(1))).view(np.int64)) for s in sets]
                firsts = []
                for s in sets:
                    usual = common[np.searchsorted(common, s)] == s
                    kept = len(s) - -(-PERCENT * len(s) // 100) + 1 if len(s) else 0
                    firsts.append(np.concatenate([s[~usual], s[usual]])[:kept].view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(texts.first_row, len(texts)).cast(pa.int64()),
                        pa.array(sizes, pa.int64()),
                        pa.array(prints, pa.int64()),
                        pa.array([group_counts(s).tobytes() for s in sets], pa.binary()),
                        pa.ListArray.from_arrays(np.cumsum([0, *map(len, firsts)]).astype(np.int32), np.concatenate(firsts)),
                    ],
                    ["doc_id", "n_shingles", "print", "groups", "firsts"],
                )

    return documents.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, print long, groups binary, firsts array<long>")


def forest(members: np.ndarray, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all members which ``near`` connects, each member being reached once.

    ``near(one, others)`` says which of the others are linked with one. Members already reached aren't asked again, so a
    group of similar ones costs about one comparison each.
    """
    links, left = [], members
    while len(left) > 1:
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            one = queue.pop()
            linked = near(one, left)
            links += [(one, int(other)) for other in left[linked]]
            queue += left[linked].tolist()
            left = left[~linked]
    return links


class CountTree:
    """A two-level R-tree over points of group counts: leaves of sets with like sizes, bounded by their largest counts."""

    def __init__(self, sizes: np.ndarray, counts: list[np.ndarray]):
        self.sizes, self.width = sizes, min(map(len, counts))
        # Groups are powers of two, so larger points fold onto smaller ones by adding.
        self.counts, self.points = counts, np.stack([c.reshape(-1, self.width).sum(0, dtype=np.uint16) for c in counts])
        self.leaf = np.empty(len(sizes), np.int64)
        self.leaf[np.argsort(sizes, kind="stable")] = np.arange(len(sizes)) // LEAF
        self.highest = np.stack([self.points[self.leaf == n].max(0) for n in range(self.leaf.max() + 1)])
        self.largest = np.array([sizes[self.leaf == n].max() for n in range(self.leaf.max() + 1)])

    def near(self, one: int, others: np.ndarray) -> np.ndarray:
        """Which of the others may overlap enough: the sum of the smaller counts is never below the true overlap."""
        size, point = self.sizes[one], self.points[one]
        open_leaf = (np.minimum(point, self.highest).sum(1) >= -(-PERCENT * size // 100)) & (100 * self.largest >= PERCENT * size)
        maybe = open_leaf[self.leaf[others]]
        rest = others[maybe]
        fits = np.minimum(point, self.points[rest]).sum(1) >= least_overlap(size, self.sizes[rest])
        for n in np.flatnonzero(fits):  # with all groups that both have
            a, b = self.counts[one], self.counts[rest[n]]
            width = min(len(a), len(b))
            if width > self.width:
                fits[n] = np.minimum(a.reshape(-1, width).sum(0), b.reshape(-1, width).sum(0)).sum() >= least_overlap(size, self.sizes[rest[n]])
        maybe[maybe] = fits
        return maybe


LINKS = "a long, b long"


def _links(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    ends = np.array(pairs, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index the documents of each tile and connect those whose counts allow enough overlap."""
    for table, bounds in whole_groups(batches, "tile"):
        ids, sizes, pairs = table.column("doc_id").to_numpy(), table.column("n_shingles").to_numpy(), set()
        points = [np.frombuffer(p, np.uint8) for p in table.column("groups").to_pylist()]
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if end - start == 2:
                width, need = min(len(points[start]), len(points[start + 1])), least_overlap(int(sizes[start]), int(sizes[start + 1]))
                if min(sizes[start], sizes[start + 1]) < need:
                    continue
                one, other = (p if len(p) == width else p.reshape(-1, width).sum(0) for p in points[start:end])
                if np.minimum(one, other).sum() >= need:
                    pairs.add((int(ids[start]), int(ids[start + 1])))
            else:
                tree = CountTree(sizes[start:end], points[start:end])
                pairs.update((int(ids[start + a]), int(ids[start + b])) for a, b in forest(np.arange(end - start), tree.near))
        yield _links(list(pairs))


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the whole shingle sets of the documents of each family, and connect the similar ones."""
    for table, bounds in whole_groups(batches, "tile"):
        ids = table.column("doc_id").to_numpy()
        sets = [s for texts in slices(table.column("text").chunk(0)) for s in shingle_sets(texts)]
        pairs = []
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            sizes = np.array([len(s) for s in sets[start:end]])
            flat = np.concatenate(sets[start:end])
            _, codes = np.unique(flat, return_inverse=True)
            own = np.split(codes, np.cumsum(sizes)[:-1])
            marked = np.zeros(len(flat), bool)

            def near(one: int, others: np.ndarray) -> np.ndarray:
                marked[own[one]] = True
                common = np.array([np.count_nonzero(marked[own[other]]) for other in others])
                marked[own[one]] = False
                return common >= least_overlap(sizes[one], sizes[others])

            pairs += [(int(ids[start + a]), int(ids[start + b])) for a, b in forest(np.arange(end - start), near)]
        yield _links(pairs)


def links_by_tiles(members: DataFrame, room: int, compare: Callable[[DataFrame], DataFrame], written: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links (a, b) that connect all documents which comparing every pair within each group would connect.

    ``members`` has a row (family, doc_id, weight, parts) for each document of a group, ``parts`` being the group's weight
    over ``room``, rounded up. ``compare`` links the documents (doc_id, tile) of each tile. The parts of a large group are
    tiles that share a few pivots, which connect what is alike. Only documents outside its largest connected set then
    meet the other parts, in tiles of up to twice ``room``. So near copies cost a constant number of rows each.
    """
    tiled = lambda rows: rows.select("doc_id", F.xxhash64("family", "part", "chunk").alias("tile")).distinct()
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    members = members.withColumns({"part": F.pmod(F.xxhash64("doc_id"), F.col("parts")), "chunk": F.lit(-1).cast("long")})
    large = written(members.filter("parts > 1"))
    if large.isEmpty():
        return compare(tiled(members))
    ranked = large.withColumn("rank", F.row_number().over(Window.partitionBy("family").orderBy(F.xxhash64("doc_id", F.lit(1)))))
    pivots = ranked.filter(F.col("rank") <= PIVOTS).select("family", "doc_id", every("parts").alias("part"), "chunk")
    links = written(compare(tiled(members.select("family", "doc_id", "part", "chunk").union(pivots))))

    found = large.join(connected_components(links), F.col("doc_id") == F.col("node"), "left").withColumn("linked", F.coalesce("component", "doc_id"))
    # One row for each large group.
    main = found.groupBy("family", "linked").count().groupBy("family").agg(F.max_by("linked", F.struct("count", "linked")).alias("main"))
    rest = written(found.join(F.broadcast(main), "family").filter("linked <> main").select("family", "doc_id", "weight", "parts"))
    chunks = F.broadcast(rest.groupBy("family").agg(F.ceil(F.sum("weight") / room).alias("chunks")))
    apart = rest.join(chunks, "family").select("family", "doc_id", every("parts").alias("part"), F.pmod(F.xxhash64("doc_id", F.lit(2)), F.col("chunks")).alias("chunk"))
    whole = large.drop("chunk").join(chunks, "family").select("family", "doc_id", "part", every("chunks").alias("chunk"))
    return links.union(compare(tiled(whole.union(apart))))


def similar_groups(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each document, linked where the Jaccard similarity is at least 0.8.

    ``component_id`` is the smallest doc_id that links reach. Documents with equal sets are one from the start. The index
    is sharded by rare shingles: each R-tree holds documents that share one, and similar documents always meet in some
    tree or are connected through others. What the trees connect forms families, whose whole sets are then compared. Large
    shards and families are compared in parts (see ``links_by_tiles``). Null and empty texts have no shingles and no links. Ids are integers; repeated rows
    give repeated results; other columns are ignored.
    """
    spark = documents.sparkSession
    folder = fresh_dir(spark, "similar-documents")

    def written(rows: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    signed = written(_signatures(documents, _common_shingles(documents)))
    same_set = ["n_shingles", "print"]
    classes = signed.filter("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("first_id"))
    members = signed.join(classes, same_set, "left").select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id"))
    unlike = signed.join(classes.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])

    def search(tiles: DataFrame) -> DataFrame:
        indexed = tiles.join(unlike.select("doc_id", "n_shingles", "groups"), "doc_id")
        return indexed.repartition("tile").sortWithinPartitions("tile").mapInArrow(_search, LINKS).distinct()

    def verify(tiles: DataFrame) -> DataFrame:
        texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(tiles, "doc_id")
        return texts.repartition("tile").sortWithinPartitions("tile").mapInArrow(_verify, LINKS)

    listed = unlike.select("doc_id", F.explode("firsts").alias("family"))
    shared = listed.withColumn("found", F.expr("count(*) OVER (PARTITION BY family)")).filter("found > 1")
    shards = written(shared.select("family", "doc_id", F.lit(1).cast("long").alias("weight"), F.ceil(F.col("found") / SHARD_DOCUMENTS).alias("parts")))
    families = connected_components(links_by_tiles(shards, SHARD_DOCUMENTS, search, written))

    sized = written(families.join(unlike.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("weight")), "node").select(F.col("component").alias("family"), F.col("node").alias("doc_id"), "weight"))
    large = sized.groupBy("family").agg(F.ceil(F.sum("weight") / FAMILY_SHINGLES).alias("parts")).filter("parts > 1")
    parted = sized.join(F.broadcast(large), "family", "left").withColumn("parts", F.coalesce("parts", F.lit(1).cast("long")))
    groups = connected_components(links_by_tiles(parted, FAMILY_SHINGLES, verify, written))
    return members.join(groups, F.col("first_id") == F.col("node"), "left").select("doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return similar_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
