"""Connected components of a graph whose links are a table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.session import fresh_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), where the component is its smallest node.

    Alternating large-star and small-star steps (Kiveris et al., 2014): each points a node's neighbours at the
    smallest one, so the links shrink to one star per component in about log(n) rounds, and a node with very many
    links costs one row per link. Each round's links are written to the shared folder, so a lost executor costs at
    most one round. Links of a node to itself give a component of one; null ends are ignored.
    """
    spark = links.sparkSession
    folder = fresh_dir(spark, "components")

    def written(rows: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    def star(edges: DataFrame, large: bool) -> DataFrame:
        """``edges`` run from the larger to the smaller node; the same holds for the result."""
        around = edges.union(edges.select("b", "a")) if large else edges
        least = around.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select("node", F.least("node", "least").alias("least"))
        moved = around.join(least, F.col("a") == F.col("node"))
        if large:
            return moved.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        near = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a > b")
        return near.union(least.select("node", "least")).distinct()

    all_links = written(links.select("a", "b").dropna())
    edges = written(all_links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    mark = None
    while True:
        edges = written(star(written(star(edges, True)), False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    alone = all_links.filter("a = b").select(F.col("a").alias("node")).distinct().join(edges, F.col("node") == F.col("a"), "left_anti")
    roots = edges.select(F.col("b").alias("node")).distinct()
    inner = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return inner.union(roots.select("node", F.col("node").alias("component"))).union(alone.join(roots, "node", "left_anti").select("node", F.col("node").alias("component")))
