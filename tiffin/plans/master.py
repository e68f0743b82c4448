"""The restaurant master itself: tidied for people, and kept in dated versions for reports that must not change."""

from __future__ import annotations

import datetime
import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.functions.parsing import parse_number, strip_text
from tiffin.operators.clean import RESTAURANT_COLUMNS, dedup_restaurants, select_restaurants
from tiffin.plans.inputs import number_sql
from tiffin.session import fresh_dir, work_dir
from tiffin.sources.csv import write_csv_folder
from tiffin.sources.tables import RESTAURANT_MASTER, load_table
from tiffin.sources.versioned import committed_versions, write_version

# --- a tidy master ---------------------------------------------------------------

# White space of any script, line breaks included.
ANY_SPACE = r"(?U)\s+"


@F.arrow_udf(T.StringType())
def _composed(text: pa.Array) -> pa.Array:
    """Letters and their accents as one character where there is one (Unicode form NFC)."""
    if pc.all(pc.string_is_ascii(text)).as_py() is not False:
        return text
    return pa.array([t and unicodedata.normalize("NFC", t) for t in text.to_pylist()], pa.string())


def _tidy(text: Column) -> Column:
    """One space for every run of white space, none outside, and NULL for nothing."""
    return F.nullif(F.btrim(F.regexp_replace(text, ANY_SPACE, " ")), F.lit(""))


def tidy_restaurants(raw: DataFrame) -> DataFrame:
    """Every row of the raw master with regular text, and numbers for rating, rating_count and cost.

    No row is dropped, and tidying the result again changes nothing.  Names,
    cities, cuisines and addresses are composed Unicode with single spaces; a
    missing name becomes ``Unknown Restaurant``.  Cuisine tags are separated by
    plain commas.  ``1K+ ratings`` counts 1000, and a leading rupee sign is no
    part of the cost.  Whatever is no number then is NULL.
    """
    count = strip_text("rating_count")
    bucket = r"(?i)^([0-9]+)(K?)\+ ratings$"
    thousands = F.when(F.regexp_extract(count, bucket, 2) == "", 1.0).otherwise(1000.0)
    composed = {c: _composed(c) for c in ("restaurant_name", "city", "cuisine", "address")}
    tags = F.filter(F.transform(F.split("cuisine", ","), _tidy), lambda tag: tag.isNotNull())
    cost = F.regexp_replace(F.regexp_replace("cost", r"(?U)^\s+|\s+$", ""), "^₹", "")
    return raw.withColumns(composed).select(
        "restaurant_id",
        F.coalesce(_tidy(F.col("restaurant_name")), F.lit("Unknown Restaurant")).alias("restaurant_name"),
        _tidy(F.col("city")).alias("city"),
        parse_number("rating").alias("rating"),
        F.when(count.rlike(bucket), F.regexp_extract(count, bucket, 1).try_cast("double") * thousands)
        .otherwise(parse_number("rating_count")).alias("rating_count"),
        parse_number(cost).alias("cost"),
        F.nullif(F.array_join(tags, ","), F.lit("")).alias("cuisine"),
        "license_no", "link", _tidy(F.col("address")).alias("address"), "menu",
    )


def tidy_restaurant_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tidy the landed master, write it as CSV with a header for other tools, and return it."""
    table = fresh_dir(spark, "tidy_master")
    tidy_restaurants(load_table(spark, tables_dir, RESTAURANT_MASTER)).write.parquet(table)
    tidy = spark.read.parquet(table)
    write_csv_folder(tidy, work_dir(spark, "tidy_restaurant_master"))
    return tidy


def _tidy_sql(text: str) -> str:
    space = r"[\x{9}-\x{d} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
    return f"nullif(trim(regexp_replace(nfc_normalize({text}), '{space}', ' ', 'g'), ' '), '')"


TIDY_RESTAURANT_MASTER_SQL = f"""
SELECT restaurant_id, coalesce({_tidy_sql("restaurant_name")}, 'Unknown Restaurant') AS restaurant_name,
       {_tidy_sql("city")} AS city, {number_sql("rating")} AS rating,
       CASE WHEN regexp_matches(trim(rating_count), '^[0-9]+K?\\+ ratings$', 'i')
            THEN CAST(regexp_extract(rating_count, '[0-9]+') AS DOUBLE) * CASE WHEN rating_count ILIKE '%k+%' THEN 1000 ELSE 1 END
            ELSE {number_sql("rating_count")} END AS rating_count,
       {number_sql("ltrim(trim(cost), '₹')")} AS cost,
       nullif(array_to_string(list_filter(list_transform(string_split(cuisine, ','), lambda x: {_tidy_sql("x")}), lambda x: x IS NOT NULL), ','), '') AS cuisine,
       license_no, link, {_tidy_sql("address")} AS address, menu
FROM restaurant_master"""

# --- dated versions ---------------------------------------------------------------

ATTRIBUTES = [c for c in RESTAURANT_COLUMNS if c != "restaurant_id"]
VALID = ["valid_from", "valid_to"]


def changed_versions(known: DataFrame | None, master: DataFrame, since: datetime.datetime | None) -> DataFrame:
    """The dated versions after a new raw master that holds from ``since`` on (None: always).

    A restaurant whose attributes changed gets a new version, and its last one
    ends.  Restaurants that are the same, or that the new file lacks, keep
    theirs.  Rows without a restaurant_id are left out: no order can match them.
    """
    start = F.lit(since).cast("timestamp")
    new = dedup_restaurants(select_restaurants(master)).where("restaurant_id IS NOT NULL")
    first = new.select("restaurant_id", *ATTRIBUTES, start.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"))
    if known is None:
        return first
    last = known.where("valid_to IS NULL").select("restaurant_id", F.struct(*ATTRIBUTES).alias("_last"))
    added = first.join(last, "restaurant_id", "left").where(~F.struct(*ATTRIBUTES).eqNullSafe(F.col("_last"))).drop("_last")
    ended = known.join(added.select("restaurant_id", F.lit(True).alias("_ended")), "restaurant_id", "left")
    ended = ended.withColumn("valid_to", F.when(F.col("valid_to").isNull() & F.col("_ended"), start).otherwise(F.col("valid_to")))
    return ended.drop("_ended").unionByName(added)


def take_in_master(spark: SparkSession, history: str, master: DataFrame, since: datetime.datetime | None) -> DataFrame:
    """Write the next state of the version table ``history`` from a new master file, and return it."""
    number = max(committed_versions(spark, history), default=-1) + 1
    return write_version(spark, history, number, lambda known: changed_versions(known, master, since))


def enrich_as_of(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Cleaned orders with the restaurant attributes that were valid when they were placed.

    An order without a time takes the newest version.  Unmatched orders keep
    NULLs.  A restaurant has few versions, and exactly one is valid at a time, so
    this is an equi-join whose hot restaurants Spark can split over tasks.
    """
    renamed = versions.withColumnRenamed("restaurant_id", "_id")
    begun = F.col("valid_from").isNull() | F.col("order_time").isNull() | (F.col("order_time") >= F.col("valid_from"))
    going_on = F.col("valid_to").isNull() | (F.col("order_time") < F.col("valid_to"))
    found = orders.join(renamed, (F.col("restaurant_id") == F.col("_id")) & begun & going_on, "left")
    return found.withColumn("rating", parse_number("rating")).select(
        "order_id", "restaurant_id", "order_time", "restaurant_name", "city", "cuisine", "rating", "valid_from"
    )
