"""Count-or-time batching and positions without a one-task window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from streamland.operators.batching import batch_summary, count_batches
from streamland.operators.ordering import rank_within_groups, with_global_index, with_next

T = dt.datetime(2024, 1, 1)


def _rows(spark, times):
    data = [("t", i % 3, i, T + dt.timedelta(milliseconds=ms)) for i, ms in enumerate(times)]
    return spark.createDataFrame(data, "topic string, part_no int, msg_offset bigint, msg_time timestamp")


def _sizes(spark, times):
    s = batch_summary(count_batches(_rows(spark, times)))
    return [r["rows"] for r in s.orderBy("window_start", "batch_no").collect()]


def test_batch_sizes(spark):
    assert _sizes(spark, [i * 10 for i in range(250)]) == [100, 100, 50]
    assert _sizes(spark, [i * 10 for i in range(100)]) == [100]
    assert _sizes(spark, [i * 10 for i in range(60)] + [20_000 + i for i in range(60)]) == [60, 60]
    assert _sizes(spark, [9_999, 10_000]) == [1, 1]


def test_rank_matches_row_number_across_many_partitions(spark):
    # One hot group next to many small ones, spread over several partitions.
    data = [("hot" if i % 3 else f"g{i % 17}", (i * 7919) % 1000, i) for i in range(3000)]
    df = spark.createDataFrame(data, "g string, k int, id int").repartition(7)
    got = rank_within_groups(df, ["g"], ["k", "id"], "r")
    w = Window.partitionBy("g").orderBy("k", "id")
    want = df.withColumn("r", F.row_number().over(w) - 1)
    assert sorted(map(tuple, got.select("g", "k", "id", "r").collect())) == sorted(
        map(tuple, want.select("g", "k", "id", "r").collect())
    )


def test_global_index_and_next(spark):
    df = spark.createDataFrame([(f"k{i:04d}", i) for i in range(500)], "k string, v int").repartition(5)
    idx = with_global_index(df, ["k"]).select("k", "idx").collect()
    assert sorted((r["idx"], r["k"]) for r in idx) == [(i, f"k{i:04d}") for i in range(500)]
    nxt = {r["k"]: r["v_next"] for r in with_next(df, "k", ["v"]).collect()}
    assert nxt["k0000"] == 1 and nxt["k0498"] == 499 and nxt["k0499"] is None


def test_each_row_in_exactly_one_batch(spark):
    times = [(i * 37) % 25_000 for i in range(777)]
    b = count_batches(_rows(spark, times))
    assert b.count() == 777
    per = b.groupBy("window_start", "batch_no").count().collect()
    assert max(r["count"] for r in per) <= 100
    assert b.select("msg_offset").distinct().count() == 777
