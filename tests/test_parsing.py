"""The strict parsers against a plain-Python statement of the same rules, on generated text."""

from __future__ import annotations

import math
import re
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tiffin.functions.parsing import is_blank, parse_number, parse_order_time

WS = " \t"


def python_number(text):
    if text is None:
        return None
    s = text.strip(" \t\n\r\f\v")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", s):
        return None
    return float(s)


def python_time(text):
    if text is None:
        return None
    s = text.strip(" \t\n\r\f\v")
    m = re.fullmatch(r"([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,6})?", s)
    if not m:
        return None
    try:
        base = datetime.strptime(f"{m.group(1)} {m.group(2)}", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    frac = m.group(3)
    return base.replace(microsecond=int((frac[1:] + "000000")[:6])) if frac else base


digits = st.text(alphabet="0123456789", min_size=1, max_size=4)
numbers = st.one_of(
    st.none(),
    st.builds(
        lambda pad1, sign, a, frac, exp, pad2: f"{pad1}{sign}{a}{frac}{exp}{pad2}",
        st.sampled_from(["", " ", "\t", "  "]),
        st.sampled_from(["", "+", "-", "--"]),
        digits,
        st.one_of(st.just(""), digits.map(lambda d: "." + d), st.just("."), digits.map(lambda d: "," + d)),
        st.one_of(st.just(""), st.builds(lambda e, s, d: f"{e}{s}{d}", st.sampled_from("eE"), st.sampled_from(["", "+", "-"]), digits)),
        st.sampled_from(["", " ", "x"]),
    ),
    st.sampled_from(["", " ", "NaN", "n/a", "--", "1,5", "100+ ratings", "Too Few Ratings", ".5", "5.", "inf"]),
)

times = st.one_of(
    st.none(),
    st.builds(
        lambda pad, y, mo, d, sep, h, mi, s, frac: f"{pad}{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}{pad}",
        st.sampled_from(["", " "]),
        st.integers(1990, 2030),
        st.integers(0, 13),
        st.integers(0, 32),
        st.sampled_from([" ", "T", "  ", "_"]),
        st.integers(0, 25),
        st.integers(0, 61),
        st.integers(0, 61),
        st.one_of(st.just(""), st.text(alphabet="0123456789", min_size=1, max_size=6).map(lambda f: "." + f)),
    ),
    st.sampled_from(["", "not-a-time", "31/12/2025 18:00", "24:00", "2025-02-30 10:00:00", "2024-02-29 10:00:00"]),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(numbers, min_size=20, max_size=60))
def test_number_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_number("t")).collect()]
    for text, value in zip(texts, got):
        expected = python_number(text)
        if expected is None or value is None:
            assert value is None and expected is None, (text, value, expected)
        else:
            assert math.isclose(value, expected, rel_tol=1e-15) or (math.isinf(value) and math.isinf(expected)), text


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(times, min_size=20, max_size=60))
def test_time_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_order_time("t")).collect()]
    for text, value in zip(texts, got):
        expected = python_time(text)
        assert (value.replace(tzinfo=None) if value is not None else None) == expected, (text, value, expected)


def test_blank_rule(spark):
    rows = [(None,), ("",), ("  ",), ("\t\n",), (" a ",), ("0",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(is_blank("t")).collect()]
    assert got == [True, True, True, True, False, False]


def test_order_times_are_utc_in_any_session(spark):
    from pyspark.sql import functions as F

    from tiffin.functions.parsing import parse_order_time
    from tiffin.operators.enrich import add_time_parts

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([("2025-03-09 02:30:00",), ("2024-12-31T23:59:59.5",)], "t string")
        parts = add_time_parts(rows.select(parse_order_time("t").alias("order_time"))).withColumn("s", F.unix_seconds("order_time")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [(r.order_year, r.order_month, r.order_hour, r.s) for r in parts] == [(2025, 3, 2, 1741487400), (2024, 12, 23, 1735689599)]
