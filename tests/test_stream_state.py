"""What streams carry between micro-batches: ranges of offsets read and counters of open windows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from streamland.operators.batching import count_batches
from streamland.sources.topics import TOPIC_SCHEMA
from streamland.streaming.numbering import number_rows
from streamland.streaming.seen import RANGES, merged_ranges, new_messages

T0 = dt.datetime(2024, 3, 1)


def _messages(spark, offsets, part=0):
    return spark.createDataFrame([("t", part, at, T0, None, "made up") for at in offsets], TOPIC_SCHEMA)


def test_ranges_stay_few_and_old_copies_are_dropped(spark, tmp_dir):
    million = spark.range(2_000_000).select(
        F.lit("t").alias("topic"), F.lit(0).alias("part_no"), F.col("id").alias("msg_offset"), F.lit(T0).alias("msg_time"),
        F.lit(None).cast("string").alias("msg_key"), F.lit("x").alias("value"),
    )
    assert new_messages(million, 0, tmp_dir).count() == 2_000_000
    again = _messages(spark, [5, 1_999_999, 2_000_000, 2_000_000, 2_000_002]).union(_messages(spark, [5], part=1))
    for _ in range(2):  # the second time as a replay
        got = {(r.part_no, r.msg_offset) for r in new_messages(again, 1, tmp_dir).collect()}
        assert got == {(0, 2_000_000), (0, 2_000_002), (1, 5)}
    kept = {tuple(r) for r in spark.read.parquet(f"{tmp_dir}/1").collect()}
    assert kept == {("t", 0, 0, 2_000_000), ("t", 0, 2_000_002, 2_000_002), ("t", 1, 5, 5)}
    assert new_messages(_messages(spark, []), 2, tmp_dir).count() == 0
    assert [r.msg_offset for r in new_messages(_messages(spark, [2_000_001, 2_000_002]), 3, tmp_dir).collect()] == [2_000_001]


def test_merged_ranges_equal_a_set(spark):
    rng = random.Random(1)
    offsets = rng.sample(range(300), 200)
    merged = merged_ranges(spark.createDataFrame([("t", 0, at, at) for at in offsets], RANGES)).collect()
    assert {at for r in merged for at in range(r.first, r.last + 1)} == set(offsets)
    assert all(r.last + 1 not in offsets and r.first - 1 not in offsets for r in merged)


def test_numbers_equal_the_table_job_and_use_many_tasks(spark, tmp_dir):
    # Made-up positions: one window with 450 rows, a few quiet ones, and a row that ends them.
    rows = [("t", 0, i, T0 + dt.timedelta(milliseconds=20 * i), True) for i in range(450)]
    rows += [("t", 0, 1000 + i, T0 + dt.timedelta(seconds=30 + 4 * i), True) for i in range(9)]
    end = [("t", 0, 5000, T0 + dt.timedelta(hours=1), False)]
    late = [("t", 0, 6000, T0, True), ("t", 0, 6001, None, True)]
    schema = "topic STRING, part_no INT, msg_offset BIGINT, msg_time TIMESTAMP, passes BOOLEAN"
    out, state = f"{tmp_dir}/out", f"{tmp_dir}/state"
    # Keep Spark from bringing these few rows together.
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    old = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        for batch_id, part in enumerate([rows[:130], rows[130:420], rows[420:] + end, late]):
            for _ in range(2):  # every micro-batch is replayed
                number_rows(spark.createDataFrame(part, schema), "passes", batch_id, out, state)
            if batch_id == 0:
                assert spark.read.parquet(out).count() == 100  # 30 rows wait for a full batch or the window's end
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
    columns = ["msg_offset", "window_start", "seq_in_window", "batch_no"]
    got = spark.read.parquet(out)
    want = count_batches(spark.createDataFrame(rows, schema)).select(*columns)
    assert sorted(got.where("kind = 'batched'").select(*columns).collect()) == sorted(want.collect())
    assert [r.msg_offset for r in got.where("kind = 'late'").collect()] == [6000]
    busy = got.where((F.col("window_start") == F.lit(T0)) & (F.col("batch_id") == 1))
    assert busy.select(F.input_file_name()).distinct().count() > 1
