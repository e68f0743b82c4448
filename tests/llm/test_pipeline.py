"""The whole corpus pipeline over a small folder of tables with odd rows."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tiffin.llm.tokens import default_tokenizer
from tiffin.session import fresh_dir

DOCUMENTS = "doc_id long, source string, lang string, n_chars int, text string, spans string"


def landed(spark, documents, benchmark):
    """A folder with the tables that the pipeline reads."""
    folder = fresh_dir(spark, "test-tables")
    rows = [(n, "web", "en", None if text is None else len(text), text, "x") for n, text in documents]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, lang string, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_all_stages_on_odd_rows(spark):
    rnd = random.Random(4)
    prose = lambda: " ".join(f"w{rnd.randrange(5000)}" for _ in range(80))
    plain, copied, leaked, unnamed = prose(), prose(), prose(), prose()
    # The credential is made up for the test.
    documents = [
        (1, plain), (2, copied), (2, copied), (3, copied + " end"), (None, unnamed), (None, unnamed), (None, "the password = hunter2hunter2 " + prose()),
        (4, prose() + " " + leaked), (5, None), (6, ""), (2, prose()),
    ]
    packed = corpus_pipeline.run(spark, landed(spark, documents, [(1, leaked)])).collect()
    decode = Tokenizer.from_file(default_tokenizer()).decode
    texts = [decode(np.frombuffer(row.ids, "<u4").tolist()) for row in packed]
    holding = lambda part: sum(part in text for text in texts)
    assert (holding(plain), holding(copied), holding(unnamed), holding(leaked), holding("hunter2"), holding("[secret]")) == (1, 1, 1, 0, 0, 1)
    assert len(texts) == 7


def test_empty_documents(spark):
    assert corpus_pipeline.run(spark, landed(spark, [], [])).collect() == []
