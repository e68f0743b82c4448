"""Top-k lists with a unique 1-based rank.

A global top-k plans as ``TakeOrderedAndProject``: each task keeps its own
best k rows and only those meet in the final task, so nothing but k rows per
task crosses the network.  Ranks are numbered over those k rows only.

Per-group top-k uses ``row_number`` with a ``rank <= k`` filter, which Spark
turns into a group limit applied before the shuffle as well as after it, so
even a group holding a third of all rows ships at most k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order_by``, numbered 1..k in ``rank_col`` (first column).

    ``order_by`` should be a total order (end with the keys) so ties never
    decide membership at random.
    """
    head = df.orderBy(*order_by).limit(k)
    ranked = head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    return ranked.select(rank_col, *df.columns)


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each ``by`` group, numbered 1..k; columns ``by``, rank, rest."""
    w = Window.partitionBy(*by).orderBy(*order_by)
    ranked = df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
    rest = [c for c in df.columns if c not in by]
    return ranked.select(*by, rank_col, *rest)


def global_ranks(df: DataFrame, order_by: Sequence[Column], folder: str, rank_col: str = "rank") -> DataFrame:
    """Every row numbered from 1 under ``order_by``, however many there are; ``folder`` must be new and keeps the sorted rows.

    Rows are sorted by ranges, each in one task, and numbers go on from range to
    range, so no task sees more than its own range.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by).withColumn("_at", F.monotonically_increasing_id())
    ordered.write.parquet(folder)
    placed = df.sparkSession.read.schema(ordered.schema).parquet(folder).withColumn("_range", F.shiftright("_at", 33))
    # One row per range.
    ranges = placed.groupBy("_range").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select("_range", (F.coalesce(before, F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return placed.join(ranges, "_range").select((F.col("_at") + F.col("_shift")).alias(rank_col), *df.columns)


def without_placeholder(df: DataFrame, name_col: str = "restaurant_name", placeholder: str = "Unknown Restaurant") -> DataFrame:
    """Drop rows whose name is exactly the placeholder; NULL names are kept."""
    return df.where(~F.col(name_col).eqNullSafe(F.lit(placeholder)))
