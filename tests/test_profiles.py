"""The profile merge on a hand-written case and against day-by-day replays."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from streamland.operators.activity import activity_from_topics
from streamland.operators.profiles import aggregate_activity, daily_changes, replay_daily, upserted_profiles
from streamland.plans import inputs
from streamland.plans.profiler import run_profiler
from streamland.sources.profiles import PROFILE_SCHEMA, flatten_profiles
from tests.topics import topic_df

T = dt.datetime(2024, 1, 1)


def _msg(offset, seconds, uuid, pkg, channel, model, rectime, part=0):
    body = {"uuid": uuid, "pkg": pkg, "channel": channel, "bdModel": model, "rectime": rectime}
    return ("user", part, offset, T + dt.timedelta(seconds=seconds), None, json.dumps(body))


def test_hand_written_merge(spark, tmp_dir):
    # Made-up activity: arrival order is (msg_time, source, part_no, msg_offset).
    main = topic_df(spark, [
        _msg(1, 1, "u1", "p1", "c1", "m1", 1704153600000),
        _msg(2, 2, "u2", "p9", "c9", None, 1704153599999),
        ("user", 0, 3, T + dt.timedelta(seconds=2), None, "{truncated"),
    ])
    mirror = topic_df(spark, [
        _msg(1, 3, "u1", "p2", "c2", None, 1704240000000),
        _msg(2, 4, "u1", "p3", None, None, 1704153600001),
        _msg(3, 5, None, "px", "cx", "mx", 1704067200000),
        _msg(3, 5, None, "px", "cx", "mx", 1704067200000),
    ])
    import hashlib

    def md5(s):
        return hashlib.md5(s.encode()).hexdigest()

    stored = spark.createDataFrame(
        [
            (md5("u1"), ("u1", "old", "old", "old", "1704200000000", "2024-01-02")),
            (md5("u3"), ("u3", "a", "b", "c", "1600000000000", "2023-05-01,2023-04-01")),
            ("k-null", None),
        ],
        PROFILE_SCHEMA,
    )
    out = run_profiler(spark, main, mirror, stored, f"{tmp_dir}/profiles")
    got = {r["rowkey"]: tuple(r)[1:] for r in out.collect()}
    assert got[md5("u1")] == ("u1", "p3", "c2", "m1", "1704200000000", "2024-01-02,2024-01-03")
    assert got[md5("u2")] == ("u2", "p9", "c9", None, "1704153599999", "2024-01-01")
    # Untouched rows stay exactly as stored, unsorted days and null family included.
    assert got[md5("u3")] == ("u3", "a", "b", "c", "1600000000000", "2023-05-01,2023-04-01")
    assert got["k-null"] == (None,) * 6
    assert len(got) == 4


def _brute_daily(spark, activity, stored_flat):
    """Literal replay: merge one UTC arrival day at a time into the current table."""
    from streamland.functions.times import utc_date

    days = sorted(r[0] for r in activity.select(utc_date(F.col("msg_time"))).distinct().collect())
    current = stored_flat
    seen = []
    for d in days:
        today = activity.where(utc_date(F.col("msg_time")) == F.lit(d))
        before = {r["rowkey"]: tuple(r) for r in current.collect()}
        current = upserted_profiles(aggregate_activity(today), current)
        current = spark.createDataFrame(current.collect(), current.schema)
        after = {r["rowkey"]: tuple(r) for r in current.collect()}
        touched = {r[0] for r in today.select(F.md5("uuid")).distinct().collect()}
        created = sum(1 for k in touched if k not in before)
        changed = sum(1 for k in touched if k in before and before[k] != after[k])
        seen.append((d, created, changed, len(touched) - created - changed))
    return current, seen


def test_daily_replay_equals_loop(spark, odd):
    act = inputs.activity(spark, odd)
    stored = inputs.stored_flat(spark, odd)
    expected, changes = _brute_daily(spark, act, stored)
    got = replay_daily(act, stored)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    got_changes = sorted(tuple(r) for r in daily_changes(act, stored).collect())
    assert got_changes == sorted(changes)


def test_snapshot_before_everything_is_the_stored_table(spark, odd):
    from streamland.plans.profiler import profile_snapshot_as_of

    snap = profile_snapshot_as_of(spark, odd, "2000-01-01 00:00:00")
    assert sorted(map(tuple, snap.collect()), key=str) == sorted(
        map(tuple, inputs.stored_flat(spark, odd).collect()), key=str
    )


def test_reports_cover_every_profile(spark, odd):
    from streamland.plans import profiler

    n = profiler.merged_profile_table(spark, odd).count()
    for report in (profiler.active_day_histogram, profiler.channel_user_counts, profiler.new_users_per_day):
        assert report(spark, odd).agg(F.sum("users")).first()[0] == n


def test_flatten_keeps_null_family(spark):
    df = spark.createDataFrame([("k", None)], PROFILE_SCHEMA)
    assert tuple(flatten_profiles(df).first()) == ("k",) + (None,) * 6


def test_activity_union_keeps_repeats_between_topics(spark):
    body = json.dumps({"uuid": "u", "rectime": 1})
    a = topic_df(spark, [("user", 0, 1, T, None, body), ("user", 0, 1, T, None, body)])
    b = topic_df(spark, [("user", 0, 7, T, None, body)])
    from streamland.operators.activity import distinct_activity

    assert distinct_activity(activity_from_topics(a, b)).count() == 2


def test_bucketed_profile_table_is_joined_without_shuffling_it(spark, sf0001, tmp_dir):
    import io
    from contextlib import redirect_stdout

    stored = inputs.stored_profiles(spark, sf0001)
    main = inputs.topic(spark, sf0001, inputs.MAIN_ACTIVITY)
    mirror = inputs.topic(spark, sf0001, inputs.MIRROR_ACTIVITY)
    first = run_profiler(spark, main, mirror, stored, f"{tmp_dir}/v1", output_table="profiles_v1", buckets=8)
    from streamland.plans.profiler import build_user_profiles

    want = build_user_profiles(spark, sf0001)
    assert sorted(map(tuple, first.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        again = upserted_profiles(
            aggregate_activity(activity_from_topics(main, mirror)), flatten_profiles(spark.table("profiles_v1"))
        )
        buf = io.StringIO()
        with redirect_stdout(buf):
            again.explain()
        plan = buf.getvalue()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Only the aggregate side is exchanged by rowkey; the stored side is read bucketed.
    assert plan.count("Exchange hashpartitioning(rowkey") == 1
    assert "SortMergeJoin" in plan
    # Merging the same activity again changes nothing.
    a = sorted(map(tuple, again.collect()), key=str)
    b = sorted(map(tuple, first.collect()), key=str)
    assert a == b
