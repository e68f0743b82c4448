"""Random assignment of records to shards by a two-pass external shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.session import fresh_dir

BUCKET_BYTES = 16 << 20


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard with the highest seeded hash of (key, shard): with one more shard, a record stays or goes to the new one."""
    weights = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.struct(F.xxhash64(key, s, F.lit(seed)), s.alias("shard")))
    return F.array_max(weights)["shard"]


def write_shards(records: DataFrame, path: str, key: str = "doc_id", text: str = "text", shards: int = 24, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write ``records`` in random order under ``path``/shard=N and return the written table.

    Pass one scatters the records by seeded hashes: the key picks the shard, then one of the shard's buckets, each of
    about ``bucket_bytes`` of text. Pass two brings each bucket together, applies a seeded Fisher-Yates shuffle, and
    writes it. ``slot`` numbers a shard's records from 0 without gaps, bucket after bucket. A key alone decides its
    shard. Records with equal or null keys share a bucket; null texts count as empty. All columns are kept, except that
    ``shard`` and ``slot`` are replaced. No records give an empty table.
    """
    records = records.drop("shard", "slot")
    total = records.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 8)).first()[0] or 0
    buckets = total // (shards * bucket_bytes) + 1
    shard = shard_of(F.col(key), shards, seed)
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit(seed), F.lit("bucket")), F.lit(buckets))

    sizes = records.groupBy(shard.alias("shard"), bucket.alias("bucket")).agg(F.count("*").alias("size"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "bucket", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first_slot"))

    gathered = (
        records.select(shard.alias("shard"), bucket.alias("bucket"), F.struct(*records.columns).alias("record"))
        .groupBy("shard", "bucket")
        .agg(F.collect_list("record").alias("found"))
    )
    shuffled = gathered.join(starts, ["shard", "bucket"]).select("shard", "first_slot", F.posexplode(F.shuffle("found", F.lit(seed))).alias("place", "record"))
    (
        shuffled.select("record.*", "shard", (F.col("first_slot") + F.col("place")).alias("slot"))
        .write.partitionBy("shard")
        .parquet(path)
    )
    return records.sparkSession.read.schema(f"{_ddl(records)}, slot BIGINT, shard INT").parquet(path)


def _ddl(records: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in records.schema.fields)


def sharded_documents(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Where each document was written: shard, slot, its size and checksum, and its shard if there were one more."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    written = write_shards(documents, fresh_dir(spark, "shards"), shards=shards)
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
