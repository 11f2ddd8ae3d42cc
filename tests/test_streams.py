"""Streams equal their batch jobs, resume after a stop and survive a replayed batch."""

from __future__ import annotations

import os
import time
from collections import Counter

from pyspark.sql import functions as F

from streamland.plans import lander, loader
from streamland.sinks.partitions import committed_partitions
from streamland.sources.topics import read_topic_dump, read_topic_stream, table_path
from streamland.streaming.lander import read_landed, start_lander_stream
from streamland.streaming.loader import read_loaded, start_loader_stream
from tests.compare import norm


def _same(a, b):
    cols = b.columns
    ca = Counter(tuple(norm(v) for v in r) for r in a.select(*cols).collect())
    cb = Counter(tuple(norm(v) for v in r) for r in b.collect())
    return ca == cb


def _split_dump(spark, folder, name, into, parts=3):
    """Write a dump as ``parts`` files, by offset, into folder ``into``."""
    dump = read_topic_dump(spark, table_path(folder, name))
    for i in range(parts):
        dump.where(F.pmod(F.col("msg_offset"), F.lit(parts)) == i).coalesce(1).write.mode("append").parquet(into)


def _loaded(spark, path):
    return spark.read.parquet(path).drop("batch_id")


def test_copies_across_batches_read_once(spark, sf0001, tmp_dir):
    src = f"{tmp_dir}/in"
    dump = read_topic_dump(spark, table_path(sf0001, "subscriber_lines"))
    # The same dump twice, as two overlapping files read in two batches.
    dump.coalesce(1).write.parquet(src)
    dump.coalesce(1).write.mode("append").parquet(src)
    out = f"{tmp_dir}/table"
    q = start_loader_stream(
        spark, read_topic_stream(spark, src, max_files_per_trigger=1), out, f"{tmp_dir}/rej", f"{tmp_dir}/ck",
        trigger={"availableNow": True},
    )
    q.awaitTermination()
    assert _same(read_loaded(spark, out), loader.load_subscribers(spark, sf0001))


def test_loader_resumes_and_replays_without_duplicates(spark, sf001, tmp_dir):
    src = f"{tmp_dir}/in"
    _split_dump(spark, sf001, "subscriber_lines", src)
    out, rej, ck = f"{tmp_dir}/table", f"{tmp_dir}/rejects", f"{tmp_dir}/ck"

    def run():
        stream = read_topic_stream(spark, src, max_files_per_trigger=1)
        q = start_loader_stream(spark, stream, out, rej, ck, tap_path=f"{tmp_dir}/tap", trigger={"availableNow": True})
        q.awaitTermination()

    run()
    # Lose the record that the last batch committed, as a crash between
    # the write and the commit would; the restart replays that batch.
    commits = sorted(os.listdir(f"{ck}/commits"), key=lambda n: int(n) if n.isdigit() else -1)
    last = [c for c in commits if c.isdigit()][-1]
    os.remove(f"{ck}/commits/{last}")
    crc = f"{ck}/commits/.{last}.crc"
    if os.path.exists(crc):
        os.remove(crc)
    run()
    want = loader.load_subscribers(spark, sf001)
    assert _same(_loaded(spark, out), want)  # no duplicates despite the replayed batch
    tap = spark.read.parquet(f"{tmp_dir}/tap")
    assert tap.count() == loader.subscriber_parse(spark, sf001).count()
    assert _loaded(spark, rej).count() == loader.subscriber_rejects(spark, sf001).count()


def test_lander_commits_each_partition_and_resumes(spark, sf0001, tmp_dir):
    src = f"{tmp_dir}/in"
    dump = read_topic_dump(spark, table_path(sf0001, "person_messages"))
    first = dump.where(F.col("msg_time") < F.lit("2024-03-15").cast("timestamp"))
    first.write.parquet(src)
    loc, ck = f"{tmp_dir}/table", f"{tmp_dir}/ck"

    def run():
        q = start_lander_stream(
            spark, read_topic_stream(spark, src), "stream_land_test", "persons", loc, f"{tmp_dir}/rejects", ck,
            trigger={"availableNow": True},
        )
        q.awaitTermination()

    run()
    dump.where(F.col("msg_time") >= F.lit("2024-03-15").cast("timestamp")).write.mode("append").parquet(src)
    run()
    table = read_landed(spark, "stream_land_test.persons")
    want = lander.land_person_events(spark, sf0001)
    assert _same(table, want)
    days = {r[0] for r in want.select("statdate").distinct().collect()}
    marked = set(committed_partitions(spark, loc))
    assert {d if d is not None else "__HIVE_DEFAULT_PARTITION__" for d in days} == marked
    parts = {r[0].split("/")[0] for r in spark.sql("SHOW PARTITIONS stream_land_test.persons").collect()}
    assert parts == {f"statdate={d}" for d in marked}


def test_late_rows_are_counted_not_batched(spark, tmp_dir):
    import datetime as dt

    from streamland.sources.topics import TOPIC_SCHEMA
    from streamland.streaming.batching import batch_stream, finish_batches

    t0 = dt.datetime(2024, 3, 1)
    src = f"{tmp_dir}/in"

    def rows(times, first):
        return [("t", 0, first + i, t0 + dt.timedelta(seconds=s), None, "x") for i, s in enumerate(times)]

    # Made-up messages: 150 in the first window, then two that move the watermark past it in
    # micro-batches of their own; three more arrive for the closed window, and a last row ends the run.
    spark.createDataFrame(rows([i * 0.05 for i in range(150)], 0), TOPIC_SCHEMA).coalesce(1).write.parquet(src)
    spark.createDataFrame(rows([600], 1000), TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    for later in (rows([700], 1001), rows([1, 2, 3], 2000), rows([7200], 9000)):
        time.sleep(0.1)  # files are read in the order of their times
        spark.createDataFrame(later, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    stream = read_topic_stream(spark, src, max_files_per_trigger=1).withColumn("counted", F.col("msg_offset") != 9000)
    out = f"{tmp_dir}/out"
    finish_batches(
        batch_stream(stream, n=100, window_seconds=10, watermark="1 minute", counted="counted")
        .writeStream.format("parquet").option("checkpointLocation", f"{tmp_dir}/ck")
        .trigger(processingTime="0 seconds").start(out)
    )
    got = spark.read.parquet(out)
    kinds = Counter(r["kind"] for r in got.collect())
    assert kinds["late"] == 3
    assert got.where("msg_offset BETWEEN 2000 AND 2002 AND kind != 'late'").count() == 0
    sizes = sorted(
        r["count"] for r in got.where("kind = 'batched'").groupBy("window_start", "batch_no").count().collect()
    )
    assert sizes == [1, 1, 50, 100]


def test_batch_state_survives_restart(spark, tmp_dir):
    import datetime as dt

    from streamland.operators.batching import batch_summary, count_batches
    from streamland.sources.topics import TOPIC_SCHEMA
    from streamland.streaming.batching import batch_stream, finish_batches

    t0 = dt.datetime(2024, 3, 1)
    # Made-up messages: 130 rows in one window split over two runs, then a
    # later row that moves the watermark past it.
    rows = [("t", 0, i, t0 + dt.timedelta(milliseconds=37 * i), None, "x") for i in range(130)]
    end = [("t", 0, 999, t0 + dt.timedelta(minutes=10), None, "x")]
    src, out, ck = f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/ck"

    def start():
        stream = read_topic_stream(spark, src).withColumn("counted", F.col("msg_offset") != 999)
        return (
            batch_stream(stream, n=100, window_seconds=10, watermark="1 minute", counted="counted")
            .where("kind = 'batched'").drop("kind")
            .writeStream.format("parquet").option("checkpointLocation", ck)
            .trigger(processingTime="0 seconds").start(out)
        )

    spark.createDataFrame(rows[:70], TOPIC_SCHEMA).coalesce(1).write.parquet(src)
    q = start()
    while not (q.lastProgress and q.lastProgress["numInputRows"] == 0):
        assert q.exception() is None
        time.sleep(0.2)
    q.stop()
    assert spark.read.parquet(out).count() == 0  # 70 rows wait in state
    spark.createDataFrame(rows[70:] + end, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    finish_batches(start())
    got = sorted(tuple(r) for r in batch_summary(spark.read.parquet(out)).select("batch_no", "rows", "first_msg_offset").collect())
    want_df = count_batches(spark.createDataFrame(rows, TOPIC_SCHEMA))
    want = sorted(tuple(r) for r in batch_summary(want_df).select("batch_no", "rows", "first_msg_offset").collect())
    assert got == want == [(0, 100, 0), (1, 30, 100)]


def test_lander_stream_reads_from_the_start_position(spark, sf0001, tmp_dir):
    q = start_lander_stream(
        spark, read_topic_stream(spark, table_path(sf0001, "person_messages")), "start_test", "persons",
        f"{tmp_dir}/table", f"{tmp_dir}/rejects", f"{tmp_dir}/ck", start=lander.PERSONS_START,
        trigger={"availableNow": True},
    )
    q.awaitTermination()
    assert _same(read_landed(spark, "start_test.persons"), lander.persons_after_start(spark, sf0001))


def test_router_stream_writes_rejects_with_reasons(spark, sf0001, tmp_dir):
    from streamland.plans import router
    from streamland.streaming.router import start_router_stream

    q = start_router_stream(
        spark, read_topic_stream(spark, table_path(sf0001, "router_messages")), f"{tmp_dir}/cells",
        f"{tmp_dir}/rejects", f"{tmp_dir}/arrivals", f"{tmp_dir}/ck", trigger={"availableNow": True},
    )
    q.awaitTermination()
    got = spark.read.parquet(f"{tmp_dir}/rejects").select("part_no", "msg_offset", "reason", "value")
    assert _same(got, router.envelope_rejects(spark, sf0001))


def test_router_stream_keeps_late_messages_and_resumes(spark, tmp_dir):
    import datetime as dt

    from streamland.sources.topics import TOPIC_SCHEMA
    from streamland.streaming.router import late_arrivals, read_stream_cells, start_router_stream

    t0 = dt.datetime(2024, 3, 1)
    src = f"{tmp_dir}/in"

    def send(*seconds_and_offsets):
        # Made-up envelopes; table 007 is a name, not a number.
        rows = [
            ("t", 0, at, t0 + dt.timedelta(seconds=s), None, '{"project":"p","table":"007","data":{"n":%d}}' % at)
            for s, at in seconds_and_offsets
        ]
        time.sleep(0.1)  # files are read in the order of their times
        spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(src)

    def run():
        q = start_router_stream(
            spark, read_topic_stream(spark, src, max_files_per_trigger=1), f"{tmp_dir}/cells", f"{tmp_dir}/rejects",
            f"{tmp_dir}/arrivals", f"{tmp_dir}/ck", trigger={"availableNow": True}, database_prefix="late_test_",
        )
        q.awaitTermination()

    send((1, 0), (2, 1))
    send((600, 2))
    send((700, 3))
    run()
    # Two messages reach the router long after their window, one of them twice, and an old copy returns.
    send((3, 4), (4, 5), (4, 5))
    send((1, 0), (710, 6))
    run()
    # Lose the record that the last micro-batch was done: the restart replays it.
    last = max((c for c in os.listdir(f"{tmp_dir}/ck/commits") if c.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        os.remove(f"{tmp_dir}/ck/commits/{name}")
    run()
    cells = read_stream_cells(spark, f"{tmp_dir}/cells").collect()
    assert sorted(int(c["value"]) for c in cells) == [0, 1, 2, 3, 4, 5, 6]
    assert {c["table_name"] for c in cells} == {"007"}
    late = late_arrivals(spark, f"{tmp_dir}/arrivals").collect()
    assert [tuple(r) for r in late] == [(t0, 4, 2, 690_000)]
    table = spark.table("late_test_p.`007`")
    assert table.columns == ["rowkey", "family", "qualifier", "value"] and table.count() == 7


def test_many_windows_share_few_groups(spark, tmp_dir):
    from streamland.streaming.batching import GROUPS, batch_stream
    from tests.topics import topic_df, topic_rows

    # Made-up messages: one in each of 1000 windows, all still open.
    src, out = f"{tmp_dir}/in", f"{tmp_dir}/out"
    topic_df(spark, topic_rows(["x"] * 1000, step_ms=10_000)).coalesce(1).write.parquet(src)
    batched = batch_stream(read_topic_stream(spark, src), watermark="1 day", flush_after_ms=500)
    q = batched.writeStream.format("parquet").option("checkpointLocation", f"{tmp_dir}/ck").start(out)
    held, written = 0, 0
    try:
        while q.isActive and written < 1000:
            time.sleep(0.5)
            held = max([held, *(o["numRowsTotal"] for p in q.recentProgress for o in p["stateOperators"])])
            written = spark.read.schema(batched.schema).parquet(out).count() if os.path.exists(out) else 0
    finally:
        q.stop()
    assert 0 < held <= GROUPS
    got = spark.read.parquet(out)
    assert got.where("kind = 'batched' AND seq_in_window = 0").select("window_start").distinct().count() == 1000
