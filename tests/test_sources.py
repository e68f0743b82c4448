"""CSV connector edge cases: quoting, header trimming, by-name binding, report files."""

from __future__ import annotations

import glob
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from table_helpers import tables_dir
from tiffin.operators.reports import by_count_desc
from tiffin.plans import batch
from tiffin.session import fresh_dir
from tiffin.sources.csv import (
    DuplicateColumnError,
    parse_file,
    parse_records,
    read_export,
    read_report,
    scan_csv,
    trim_headers,
    write_csv_folder,
    write_report,
)
from tiffin.sources.tables import RESTAURANT_RAW_SCHEMA


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_tricky_field_survives_write_and_read(spark):
    # made-up values: comma, doubled quote, line break, outer spaces, unicode accents
    values = [("1", ' 12, "Main" Road,\nBlock 4 '), ("2", "Café Crème 1"), ("3", None)]
    df = spark.createDataFrame(values, "k string, address string")
    path = fresh_dir(spark, "test", "tricky")
    write_csv_folder(df.repartition(2), path)
    back = read_report(spark, path, T.StructType.fromJson(df.schema.jsonValue()))
    assert sorted(back.collect()) == sorted(df.collect())


def test_headers_are_trimmed_and_bound_by_name(spark, tmp_path):
    # made-up export: reordered, padded header names and an unknown column
    folder = tmp_path / "export"
    folder.mkdir()
    header = ['" city "', '"restaurant_id "', '"extra"'] + [f'"{c}"' for c in RESTAURANT_RAW_SCHEMA.names if c not in ("city", "restaurant_id")]
    row = ['"Kalapur"', '"100042"', '"zzz"'] + ['"v"' for _ in range(len(header) - 3)]
    (folder / "part-0.csv").write_text(",".join(header) + "\n" + ",".join(row) + "\n")
    df = read_export(spark, str(folder), RESTAURANT_RAW_SCHEMA)
    assert df.columns == RESTAURANT_RAW_SCHEMA.names
    r = df.first()
    assert (r["restaurant_id"], r["city"], r["menu"]) == ("100042", "Kalapur", "v")


def test_header_names_equal_after_trimming_fail(spark, tmp_path):
    folder = tmp_path / "dup"
    folder.mkdir()
    (folder / "part-0.csv").write_text('" order_id ","order_id"\n"a","b"\n')
    with pytest.raises(DuplicateColumnError):
        trim_headers(scan_csv(spark, str(folder)))


def test_files_with_their_own_column_order_read_as_one_table(spark, tmp_path):
    # made-up exports: the same columns in two orders, one padded, one with a column of its own and one missing
    (tmp_path / "a b.csv").write_text('city,restaurant_id,rating\n"Kala,pur",1,4.1\n')
    (tmp_path / "b.csv").write_text('" rating ",restaurant_id ,city\n3.9,2,"Two\nlines"\n')
    (tmp_path / "c.csv").write_text("note,restaurant_id,city\nx,3,C\n")
    (tmp_path / "empty.csv").write_text("")
    df = scan_csv(spark, str(tmp_path))
    got = {r["restaurant_id"]: (r["city"], r["rating"], r["note"]) for r in df.collect()}
    assert got == {"1": ("Kala,pur", "4.1", None), "2": ("Two\nlines", "3.9", None), "3": ("C", None, "x")}
    (tmp_path / "d.csv").write_text("city,restaurant_id, city\nx,3,C\n")
    with pytest.raises(DuplicateColumnError):
        scan_csv(spark, str(tmp_path))


def test_one_file_is_bound_by_its_header():
    names = ["order_id", "city", "note"]
    text = '\ufeff city ,extra,"order_id"\r\n"a ""b"",\nc ",x,1\r\n"",y,NA\r\n'
    assert parse_file(text, names).to_pylist() == [
        {"order_id": "1", "city": 'a "b",\nc ', "note": None}, {"order_id": "NA", "city": None, "note": None},
    ]
    assert parse_file("order_id,city\n", names).num_rows == parse_file("", names).num_rows == 0
    with pytest.raises(DuplicateColumnError):
        parse_file("city, city\n1,2\n", names)
    with pytest.raises(ValueError, match="lacks columns"):
        parse_file("city\n1\n", names, required=["order_id"])
    with pytest.raises(ValueError):
        parse_file("order_id,city\n1\n", names)


def test_a_long_file_is_parsed_piece_by_piece():
    text = "order_id,city\n" + '"1,\n""2""",\u00e9\n' * 300_000
    pieces = list(parse_records(pa.py_buffer(text.encode()), ["city", "order_id"]))
    assert sum(p.num_rows for p in pieces) == 300_000 and max(p.nbytes for p in pieces) < 4 << 20
    assert all(set(p.column("order_id").unique().to_pylist()) == {'1,\n"2"'} for p in pieces)


def test_report_is_one_sorted_file(spark):
    rows = [("b", 5), ("a", 5), (None, 5), ("c", 9), ("d", 1)]
    df = spark.createDataFrame(rows, "city string, total_orders bigint").repartition(3)
    path = fresh_dir(spark, "test", "report")
    write_report(df, path, by_count_desc(["city"]))
    files = [f for f in glob.glob(os.path.join(_local(path), "part-*")) if not f.endswith(".crc")]
    assert len(files) == 1
    lines = open(files[0]).read().splitlines()
    assert lines == ["city,total_orders", "c,9", ",5", "a,5", "b,5", "d,1"]


def test_missing_or_empty_report_folder_is_empty(spark, tmp_path):
    schema = batch.REPORT_SCHEMAS["orders_by_city"]
    missing = read_report(spark, str(tmp_path / "nope"), schema)
    assert missing.count() == 0 and missing.schema == schema
    (tmp_path / "empty").mkdir()
    (tmp_path / "empty" / "_SUCCESS").write_text("")
    assert read_report(spark, str(tmp_path / "empty"), schema).count() == 0


def test_report_with_several_parts_reads_all(spark):
    df = spark.range(100).select(F.col("id").cast("string").alias("city"), F.col("id").alias("total_orders"))
    path = fresh_dir(spark, "test", "parts")
    write_csv_folder(df.repartition(4), path)
    assert read_report(spark, path, batch.REPORT_SCHEMAS["orders_by_city"]).count() == 100


def test_large_parts_are_split_into_files(spark):
    path = fresh_dir(spark, "test", "many")
    write_csv_folder(spark.range(100).selectExpr("string(id) AS city", "id AS total_orders").coalesce(1), path, records_per_file=30)
    assert len(glob.glob(os.path.join(_local(path), "part-*"))) == 4
    assert read_report(spark, path, batch.REPORT_SCHEMAS["orders_by_city"]).distinct().count() == 100


def test_batch_job_writes_nine_outputs(spark):
    folder = tables_dir("sf0.001")
    out = fresh_dir(spark, "test", "batch")
    from tiffin.sources.tables import load_table

    counts: dict = {}
    detail = batch.run_batch(
        spark, load_table(spark, folder, "restaurant_master"), load_table(spark, folder, "food_orders"), out, counts
    )
    assert counts == {
        "restaurant_master": load_table(spark, folder, "restaurant_master").count(),
        "food_orders": load_table(spark, folder, "food_orders").count(),
    }
    names = sorted(os.listdir(_local(out)))
    for name in list(batch.REPORT_SCHEMAS) + [batch.DETAIL_FOLDER]:
        assert name in names
    for name in batch.REPORT_SCHEMAS:
        parts = [f for f in glob.glob(os.path.join(_local(out), name, "part-*")) if not f.endswith(".crc")]
        assert len(parts) == 1
    by_city = batch.load_saved_report(spark, out, "orders_by_city")
    assert by_city.agg(F.sum("total_orders")).first()[0] == detail.agg(F.count("order_id")).first()[0]
    first = sorted(map(tuple, detail.collect()), key=str)
    again = batch.run_batch(spark, load_table(spark, folder, "restaurant_master"), load_table(spark, folder, "food_orders"), out)
    assert sorted(map(tuple, again.collect()), key=str) == first
