"""Column functions on hand-built rows, including odd ones."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from streamland.functions.json import int_field, json_object, string_field
from streamland.functions.lists import merge_lists_all, merge_lists_distinct
from streamland.functions.numbers import parse_java_double, parse_java_int
from streamland.functions.times import partition_time, statdate_day, utc_date, utc_day_of_millis

LIST_CASES = [
    # s1, s2, kept as written, sorted set union
    ("b,a", "a,c", "a,a,b,c", "a,b,c"),
    (None, "b,a,a", "b,a,a", "a,b"),
    ("b,a", None, "b,a", "a,b"),
    (None, None, None, None),
    ("a", "", "a", "a"),
    ("", "a", ",a", "a"),
    # The inner empty field survives the split and sorts first.
    ("2024-01-02,", "2024-01-01", ",2024-01-01,2024-01-02", "2024-01-01,2024-01-02"),
]


def test_list_merges(spark):
    df = spark.createDataFrame([(a, b) for a, b, _, _ in LIST_CASES], "s1 string, s2 string")
    got = df.select(
        merge_lists_all(F.col("s1"), F.col("s2")).alias("all"),
        merge_lists_distinct(F.col("s1"), F.col("s2")).alias("distinct"),
    ).collect()
    assert [(r["all"], r["distinct"]) for r in got] == [(c, d) for _, _, c, d in LIST_CASES]


def test_java_number_parsing(spark):
    df = spark.createDataFrame(
        [("41",), ("+41",), (" 41",), ("x",), ("1e2",), ("2147483648",), ("-7",), (None,)], "s string"
    )
    ints = [r[0] for r in df.select(parse_java_int(F.col("s"))).collect()]
    assert ints == [41, 41, None, None, None, None, -7, None]
    dbl = spark.createDataFrame(
        [("1.5",), (" 2 ",), ("1e2",), ("NaN",), ("-inf",), ("Infinity",), ("1.",), (".5",), ("abc",), ("0x10",), ("",)],
        "s string",
    )
    got = [r[0] for r in dbl.select(parse_java_double(F.col("s"))).collect()]
    assert got[:3] == [1.5, 2.0, 100.0]
    assert math.isnan(got[3])
    assert got[4] == -math.inf and got[5] == math.inf
    assert got[6:8] == [1.0, 0.5]
    assert got[8:] == [None, None, None]


def test_json_fields(spark):
    # Made-up message texts, one per JSON edge case.
    rows = [
        ('{"uuid":"u1","rectime":1709455125959}',),
        ('  {"uuid":"u2","rectime":"1709455125959"} ',),
        ('{"uuid":7,"rectime":1.5}',),
        ('{"uuid":null,"rectime":null}',),
        ('{"rectime":"17 "}',),
        ("[1]",),
        ("{bad",),
        (None,),
        ('{"uuid":"a","uuid":"b"}',),
    ]
    df = spark.createDataFrame(rows, "value string").select(json_object(F.col("value")).alias("v"))
    got = df.select(
        F.col("v").isNotNull().alias("obj"),
        string_field(F.col("v"), "uuid").alias("uuid"),
        int_field(F.col("v"), "rectime").alias("rectime"),
    ).collect()
    assert [tuple(r) for r in got] == [
        (True, "u1", 1709455125959),
        (True, "u2", 1709455125959),
        (True, None, None),
        (True, None, None),
        (True, None, None),
        (False, None, None),
        (False, None, None),
        (False, None, None),
        (True, "b", None),
    ]


STATDATES = [
    ("2024-01-01 23:59:59", "2024-01-01"),
    ("2024-01-02 00:00:00.123", "2024-01-02"),
    ("2024-01-02", "2024-01-02"),
    ("2024-03-06T09:42:24Z", "2024-03-06"),
    ("12:30:00", None),
    ("junk", None),
    ("2024/03/23", None),
    ("2024-02-30", None),
    (None, None),
]


def test_statdate_day(spark):
    df = spark.createDataFrame([(a,) for a, _ in STATDATES], "s string")
    assert [r[0] for r in df.select(statdate_day(F.col("s"))).collect()] == [b for _, b in STATDATES]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_days_do_not_depend_on_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(1704153599999,), (1704153600000,), (-1,), (None,)], "ms bigint")
        days = [r[0] for r in df.select(utc_day_of_millis(F.col("ms"))).collect()]
        assert days == ["2024-01-01", "2024-01-02", "1970-01-01", None]
        ts = spark.createDataFrame([(1704153599999,)], "ms bigint").select(F.timestamp_millis("ms").alias("t"))
        assert ts.select(utc_date(F.col("t")).cast("string")).first()[0] == "2024-01-01"
        pt = spark.createDataFrame([("2024-03-21",)], "d string").select(F.unix_millis(partition_time(F.col("d"))))
        assert pt.first()[0] == 1710979200000
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
