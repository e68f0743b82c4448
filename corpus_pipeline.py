"""From raw documents to packed training sequences: each stage works on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.decontaminate import without_benchmark
from tiffin.llm.packing import pack, token_pieces, written_pieces
from tiffin.llm.secrets import mask_secrets
from tiffin.llm.similar_documents import similar_groups
from tiffin.llm.tokens import default_tokenizer
from tiffin.llm.toxicity import held_out, score_toxicity, train_toxicity
from tiffin.session import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier, fitted on the labelled ones, finds rather not toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~held_out())
    return score_toxicity(docs, train_toxicity(docs, labels)).filter("toxicity < 0.5").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates.

    Rows are told apart by a number of their own, so null and repeated ids lose no text, and of repeated rows one stays.
    Texts without words have no duplicates and all stay.
    """
    path, number = fresh_dir(spark, "numbered-documents"), "_row_number"
    docs.withColumn(number, F.monotonically_increasing_id()).write.parquet(path)  # written, since a second run could number rows anew
    numbered = spark.read.parquet(path)
    first = similar_groups(numbered.select(F.col(number).alias("doc_id"), "text")).filter("component_id = doc_id").select(F.col("doc_id").alias(number))
    return numbered.join(first, number, "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't repeat a benchmark item."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts masked."""
    return mask_secrets(docs, fresh_dir(spark, "secret-ledger")).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in pieces, each with its training sequence and its place there."""
    return pack(written_pieces(token_pieces(docs, default_tokenizer())))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table. Each result is written to the shared folder and read again."""
    folder = fresh_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
