"""Profile, dedup and reconciliation checks against brute force over pandas."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from table_helpers import tables_dir
from tiffin.operators.clean import dedup_by_key
from tiffin.plans import quality
from tiffin.plans.inputs import cleaned_inputs


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_profile_matches_pandas(spark, scale):
    folder = tables_dir(scale)
    got = quality.data_quality_profile(spark, folder).toPandas().set_index(["table_name", "column_name"])
    for table in quality.PROFILED_TABLES:
        pdf = pd.read_parquet(f"{folder}/{table}.parquet")
        for col in pdf.columns:
            s = pdf[col]
            row = got.loc[(table, col)]
            assert row["n_rows"] == len(s)
            assert row["n_null"] == int(s.isna().sum())
            is_text = s.dtype == object
            blank = int(s.dropna().map(lambda v: str(v).strip() == "").sum()) if is_text else 0
            assert row["n_blank"] == blank, (table, col)
            assert row["n_distinct"] == s.dropna().nunique(), (table, col)
        assert len(got.loc[table]) == len(pdf.columns)


def test_dedup_is_independent_of_partitioning(spark):
    # made-up rows: two versions of one key, a NULL key thrice, verbatim repeats
    rows = [("k1", "b", "x"), ("k1", "a", "z"), ("k1", "b", None), (None, "q", "1"), (None, "r", None),
            (None, "r", "0"), ("k2", None, None), ("k2", None, None)]
    df = spark.createDataFrame(rows, "k string, c1 string, c2 string")
    expected = sorted(map(tuple, dedup_by_key(df, "k").collect()), key=str)
    for n in (1, 3, 7):
        again = sorted(map(tuple, dedup_by_key(df.repartition(n).orderBy(F.rand(n)), "k").collect()), key=str)
        assert again == expected
    assert ("k1", "b", "x") in expected and (None, "r", "0") in expected and ("k2", None, None) in expected
    twice = dedup_by_key(dedup_by_key(df, "k"), "k")
    assert sorted(map(tuple, twice.collect()), key=str) == expected


def test_null_order_ids_add_nothing_to_counts(spark):
    inputs = cleaned_inputs(spark, tables_dir("odd"))
    row = inputs.orders.agg(F.count(F.lit(1)).alias("rows"), F.count("order_id").alias("ids")).first()
    assert row["rows"] == row["ids"] + 1


def test_reconciliation_passes_and_fails(spark):
    result = quality.report_reconciliation(spark, tables_dir("odd")).collect()
    assert len(result) == 7 and all(r["matches"] for r in result)
    assert {r["report_total"] for r in result} == {result[0]["expected"]}
    mismatch = spark.createDataFrame(
        [("orders_by_city", 10, 10, True), ("orders_by_hour", 9, 10, False)],
        "report string, report_total bigint, expected bigint, matches boolean",
    )
    with pytest.raises(quality.ReconciliationError, match="orders_by_hour"):
        quality.assert_reconciled(mismatch)


def test_quarantine_reasons(spark):
    # made-up raw rows covering every check, including blanks that are missing rather than bad
    cols = ["order_id", "customer_id", "driver_id", "restaurant_id", "restaurant_name", "cuisine", "city", "quantity",
            "unit_price", "total_amount", "payment_method", "order_status", "order_time",
            "delivery_duration_minutes", "distance_km", "customer_rating"]
    base = dict.fromkeys(cols, None)
    rows = [
        {**base, "order_id": "o1", "restaurant_id": "r1", "quantity": "2", "order_time": "2025-01-01 10:00:00",
         "delivery_duration_minutes": "30.5"},
        {**base, "order_id": None, "restaurant_id": "r9", "quantity": "n/a", "order_time": "2025-02-30 10:00:00",
         "delivery_duration_minutes": "NaN"},
        {**base, "order_id": "o3", "restaurant_id": " r1", "quantity": "  ", "order_time": "",
         "delivery_duration_minutes": " 12 "},
    ]
    orders = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], ", ".join(f"{c} string" for c in cols))
    restaurants = spark.createDataFrame([("r1",)], "restaurant_id string")
    unknown = quality.unknown_restaurant_ids(orders, restaurants)
    assert sorted(r["restaurant_id"] for r in unknown.collect()) == [" r1", "r9"]
    got = sorted(((r["order_id"], r["reason"], r["raw_value"]) for r in quality.bad_order_rows(orders, unknown).collect()), key=str)
    assert got == sorted([
        (None, "null_order_id", None),
        (None, "bad_order_time", "2025-02-30 10:00:00"),
        (None, "bad_quantity", "n/a"),
        (None, "bad_duration", "NaN"),
        (None, "unknown_restaurant", "r9"),
        ("o3", "unknown_restaurant", " r1"),
    ], key=str)
