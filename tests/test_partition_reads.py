"""Reading new days in order, and upserts that leave other buckets alone."""

from __future__ import annotations

import pytest

from streamland.sinks.buckets import create_keyed_table, read_keyed_table, upsert_keyed_table
from streamland.sinks.compaction import pack_partitions
from streamland.sinks.partitions import create_partitioned_table, mark_committed, write_partitions
from streamland.sources.partitions import new_days


def test_new_days_are_read_once_and_in_order(spark, tmp_dir):
    name = create_partitioned_table(spark, "days_test", "t", f"{tmp_dir}/t", drop_first=True)
    cursor = f"{tmp_dir}/cursor"

    def land(*days, commit=True):
        rows = [(i, "made up", 1, day) for i, day in enumerate(days)]
        write_partitions(spark.createDataFrame(rows, "id int, name string, age int, statdate string"), name)
        if commit:
            mark_committed(spark, f"{tmp_dir}/t", set(days))

    def read():
        return [(day, rows.count()) for day, rows in new_days(spark, name, cursor)]

    land("2024-01-03", "2024-01-02", "2024-01-02", None)
    with pytest.raises(RuntimeError):
        for day, _ in new_days(spark, name, cursor):
            if day == "2024-01-03":
                raise RuntimeError("the caller fails on the second day")
    assert read() == [("2024-01-03", 1)]
    land("2024-01-04", commit=False)
    assert read() == []
    land("2024-01-01", "2024-01-04")
    pack_partitions(spark, name)
    assert read() == [("2024-01-01", 1), ("2024-01-04", 2)]
    assert read() == []


def test_upsert_keeps_the_files_of_other_buckets(spark, tmp_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS keyed_test")
    rows = spark.createDataFrame([(f"k{i}", i) for i in range(200)], "k string, v int")
    create_keyed_table(rows, "keyed_test.t", "k", f"{tmp_dir}/t", 16)
    before = set(spark.table("keyed_test.t").inputFiles())
    started = read_keyed_table(spark, "keyed_test.t")
    changes = spark.createDataFrame([("k5", -5), ("new", 1)], "k string, v int")
    for _ in range(2):  # the second time changes nothing
        touched = upsert_keyed_table(changes, "keyed_test.t")
        assert 1 <= touched <= 2
    want = {f"k{i}": i for i in range(200)} | {"k5": -5, "new": 1}
    got = read_keyed_table(spark, "keyed_test.t").collect()
    assert {r.k: r.v for r in got} == want and len(got) == len(want)
    assert len(before & set(spark.table("keyed_test.t").inputFiles())) == len(before) - touched
    assert upsert_keyed_table(changes.where("false"), "keyed_test.t") == 0
    assert started.columns == ["k", "v"]


def test_upsert_into_an_empty_bucket(spark, tmp_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS keyed_test")
    create_keyed_table(spark.createDataFrame([("a", 1)], "k string, v int"), "keyed_test.few", "k", f"{tmp_dir}/few", 64)
    upsert_keyed_table(spark.createDataFrame([(f"b{i}", i) for i in range(9)], "k string, v int"), "keyed_test.few")
    assert read_keyed_table(spark, "keyed_test.few").count() == 10
