"""Connector options, catalog steps, partition commits and keyed upserts."""

from __future__ import annotations

import os

from streamland.sinks.compaction import pack_partitions
from streamland.sinks.partitions import (
    committed_partitions,
    create_partitioned_table,
    mark_committed,
    write_partitions,
)
from streamland.sources.topics import kafka_options


def test_kafka_options_plain_and_authenticated():
    plain = kafka_options("b1:9092,b2:9092", "user", starting_offsets="latest", max_offsets_per_trigger=10)
    assert plain["subscribe"] == "user" and plain["startingOffsets"] == "latest"
    assert plain["maxOffsetsPerTrigger"] == "10" and "kafka.security.protocol" not in plain
    # Made-up credentials for the test.
    auth = kafka_options("b:9092", "t", user="alice", password="not-a-secret")
    assert auth["kafka.security.protocol"] == "SASL_PLAINTEXT"
    assert auth["kafka.sasl.mechanism"] == "SCRAM-SHA-256"
    assert 'username="alice"' in auth["kafka.sasl.jaas.config"]


def test_partitioned_table_commit(spark, tmp_dir):
    loc = f"{tmp_dir}/t"
    name = create_partitioned_table(spark, "commit_test", "t", loc, drop_first=True)
    rows = spark.createDataFrame(
        [(1, "a", 3, "2024-01-01"), (2, "b", 4, None)], "id int, name string, age int, statdate string"
    )
    write_partitions(rows, name)
    mark_committed(spark, loc, ["2024-01-01", None])
    assert committed_partitions(spark, loc) == ["2024-01-01", "__HIVE_DEFAULT_PARTITION__"]
    assert spark.table(name).count() == 2
    parts = sorted(r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect())
    assert parts == ["statdate=2024-01-01", "statdate=__HIVE_DEFAULT_PARTITION__"]
    # Creating again leaves the data; only an explicit request drops it.
    create_partitioned_table(spark, "commit_test", "t", loc)
    assert spark.table(name).count() == 2
    assert os.path.exists(f"{loc}/statdate=2024-01-01/_SUCCESS")
    create_partitioned_table(spark, "commit_test", "t", loc, drop_first=True)
    assert spark.table(name).count() == 0
    write_partitions(rows, name)
    assert spark.table(name).count() == 2


def test_packing_keeps_rows_and_readers(spark, tmp_dir):
    name = create_partitioned_table(spark, "pack_test", "t", f"{tmp_dir}/t", drop_first=True)
    days = ["2024-01-01", "2024-01-02", None, "it's"]  # the last one is no day and is left alone
    rows = [(i, "made up", i % 7, days[i % 4]) for i in range(400)]
    schema = "id int, name string, age int, statdate string"
    for first in range(0, 400, 100):
        write_partitions(spark.createDataFrame(rows[first : first + 100], schema), name)
    write_partitions(spark.createDataFrame([(1000, "x", 1, "2024-01-03")], schema), name)
    before = spark.table(name)
    planned = before.groupBy("statdate").count()
    planned.explain()  # lists its files now, as a reader that began before the switch
    report = {r.statdate: tuple(r)[1:5] for r in pack_partitions(spark, name).collect()}
    assert report == {day: (100, 100, 4, 1) for day in days[:3]} | {"it's": (100, 100, 4, 4), "2024-01-03": (1, 1, 1, 1)}
    assert sorted(map(str, spark.table(name).collect())) == sorted(map(str, before.collect()))
    assert {r["count"] for r in planned.collect()} == {100, 1}
    assert len(spark.table(name).inputFiles()) == 8
    again = pack_partitions(spark, name).collect()
    assert all(r.files_before == r.files_after and r.old_folder is None for r in again)
    # Rows that land later join the packed ones.
    write_partitions(spark.createDataFrame([(2000, "late", 1, None)], schema), name)
    assert spark.table(name).count() == 402
    assert {r.statdate for r in pack_partitions(spark, name).collect() if r.old_folder} == {None}
    small = {r.statdate: r.files_after for r in pack_partitions(spark, name, target_bytes=1).collect()}
    assert small[None] == 1 and spark.table(name).count() == 402


def test_console_tap_prints_raw_lines(spark, tmp_dir):
    # A console sink is a second consumer of the raw lines.
    src = f"{tmp_dir}/in"
    spark.createDataFrame([("x,1",)], "value string").write.parquet(src)
    q = (
        spark.readStream.schema("value string").parquet(src)
        .writeStream.format("console").option("checkpointLocation", f"{tmp_dir}/ck")
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    assert q.lastProgress["numInputRows"] == 1
