"""The tidied master and its dated versions on a few made-up restaurants."""

from __future__ import annotations

import datetime

from table_helpers import tables_dir
from tiffin.plans.master import enrich_as_of, take_in_master, tidy_restaurants
from tiffin.session import fresh_dir
from tiffin.sources.tables import RESTAURANT_RAW_COLUMNS, RESTAURANT_RAW_SCHEMA, load_table


def raw(spark, *rows):
    return spark.createDataFrame([tuple(r.get(c) for c in RESTAURANT_RAW_COLUMNS) for r in rows], RESTAURANT_RAW_SCHEMA)


def test_tidying(spark):
    got = tidy_restaurants(raw(
        spark,
        {"restaurant_id": " 7", "restaurant_name": "Café  Crème\n1 ", "rating_count": "20k+ Ratings", "cost": " ₹ 300", "cuisine": " Thai ,,  North  Indian,", "menu": " m "},
        {"restaurant_id": "8", "restaurant_name": "　", "rating_count": "Too Few Ratings", "cost": "₹", "cuisine": " , ", "rating": " 4.1 ", "city": ""},
    )).orderBy("restaurant_id").collect()
    assert tuple(got[0]) == (" 7", "Café Crème 1", None, None, 20000.0, 300.0, "Thai,North Indian", None, None, None, " m ")
    assert tuple(got[1]) == ("8", "Unknown Restaurant", None, 4.1, None, None, None, None, None, None, None)


def test_tidying_twice_changes_nothing(spark):
    once = tidy_restaurants(load_table(spark, tables_dir("odd"), "restaurant_master"))
    again = tidy_restaurants(once.selectExpr(*[f"CAST({c} AS STRING) {c}" for c in once.columns]))
    assert sorted(map(repr, once.collect())) == sorted(map(repr, again.collect()))


def test_versions_hold_from_their_date(spark):
    day = lambda n: datetime.datetime(2025, 1, n, tzinfo=datetime.timezone.utc)
    history = fresh_dir(spark, "test", "history")
    take_in_master(spark, history, raw(spark, {"restaurant_id": "1", "city": "A"}, {"restaurant_id": "2", "city": "B"}), None)
    take_in_master(spark, history, raw(spark, {"restaurant_id": "1", "city": "C", "rating": "4.0"}, {"restaurant_id": "3"}), day(10))
    versions = take_in_master(spark, history, raw(spark, {"restaurant_id": "1", "city": "C", "rating": "4.0"}), day(20))
    assert versions.count() == 4  # only one restaurant changed, and one is new
    rows = [("a", "1", day(9)), ("b", "1", day(10)), ("c", "1", None), ("d", "2", day(30)), ("e", "3", day(1)), ("f", None, day(1)), ("g", " 1", day(1))]
    rows += [(f"hot{n}", "1", day(1 + n % 28)) for n in range(3000)]
    orders = spark.createDataFrame(rows, "order_id string, restaurant_id string, order_time timestamp")
    got = {r.order_id: (r.city, r.rating) for r in enrich_as_of(orders, versions).collect()}
    assert len(got) == len(rows) and [got[c] for c in "abcdefg"] == [("A", None), ("C", 4.0), ("C", 4.0), ("B", None), (None, None), (None, None), (None, None)]
    assert all(got[f"hot{n}"][0] == ("A" if 1 + n % 28 < 10 else "C") for n in range(3000))
