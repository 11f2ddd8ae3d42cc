"""Attribute versions against a plain loop over each user's messages."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from streamland.operators.activity import ATTRIBUTES
from streamland.operators.history import attribute_history
from streamland.plans import inputs, profiler

ORDER = ("msg_time", "source", "part_no", "msg_offset")


def _loop(rows) -> Counter:
    users: dict[str, list] = {}
    for row in sorted(set(rows), key=lambda r: tuple(r[c] for c in ORDER)):
        versions = users.setdefault(row.uuid, [])
        last = versions[-1][0] if versions else (None,) * len(ATTRIBUTES)
        state = tuple(row[a] if row[a] is not None else old for a, old in zip(ATTRIBUTES, last))
        if not versions or state != last:
            versions.append((state, row.msg_time))
    return Counter(
        (user, i + 1, *state, start, versions[i + 1][1] if i + 1 < len(versions) else None)
        for user, versions in users.items()
        for i, (state, start) in enumerate(versions)
    )


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_history_equals_a_loop(spark, folder, request):
    tables = request.getfixturevalue(folder)
    history = profiler.profile_attribute_history(spark, tables).persist()
    rows = inputs.activity(spark, tables).select("uuid", *ORDER, *ATTRIBUTES).collect()
    assert Counter(map(tuple, history.collect())) == _loop(rows)
    last = history.where("valid_to IS NULL").select("uuid", *ATTRIBUTES)
    assert Counter(map(tuple, last.collect())) == Counter(map(tuple, profiler.latest_attributes(spark, tables).collect()))


def test_one_busy_key_spans_partitions(spark):
    # Made-up rows of one user whose value comes, stays unknown for long, and comes back.
    value = F.when(F.col("id").isin(0, 700), "a").when(F.col("id") == 350, "b")
    rows = spark.range(1000).select(F.lit("u").alias("uuid"), "id", value.alias("pkg"), F.timestamp_seconds("id").alias("at"))
    got = attribute_history(rows, "uuid", ["pkg"], ["id"], "at").orderBy("version").collect()
    assert [(r.version, r.pkg, r.valid_from.second + 60 * r.valid_from.minute) for r in got] == [(1, "a", 0), (2, "b", 350), (3, "a", 700)]


def test_values_are_handed_on_between_blocks(spark):
    # Made-up rows of two users with values that come rarely, cut into blocks of every size.
    rows = [(f"u{i % 2}", i, "ab"[i // 7 % 2] if i % 5 == 0 else None, "x" if i == 4 else None) for i in range(60)]
    frame = spark.createDataFrame(rows, "uuid string, id long, pkg string, channel string")
    frame = frame.withColumn("at", F.timestamp_seconds("id"))
    got = [
        Counter(map(tuple, attribute_history(frame, "uuid", ["pkg", "channel"], ["id"], "at", block_rows=size).collect()))
        for size in (1000, 1, 7)
    ]
    assert got[0] == got[1] == got[2]
    assert sum(got[0].values()) > 6
