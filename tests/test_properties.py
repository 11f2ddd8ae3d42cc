"""Laws of the list merge and of batching, checked on generated inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamland.functions.lists import merge_lists_distinct
from streamland.operators.batching import count_batches
from streamland.operators.subscribers import parse_subscribers
from tests.topics import topic_df, topic_rows

member = st.sampled_from(["", "2024-01-01", "2024-01-02", "2024-01-03", "b", "a"])
joined = st.one_of(st.none(), st.lists(member, max_size=4).map(",".join))
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.tuples(joined, joined, joined), min_size=1, max_size=8))
def test_set_merge_laws(spark, triples):
    df = spark.createDataFrame(triples, "a string, b string, c string")
    m = merge_lists_distinct
    a, b, c = F.col("a"), F.col("b"), F.col("c")
    r = df.select(
        m(a, b).eqNullSafe(m(b, a)).alias("commutative"),
        m(m(a, b), c).eqNullSafe(m(a, m(b, c))).alias("associative"),
        m(m(a, b), m(a, b)).eqNullSafe(m(a, b)).alias("idempotent"),
    ).collect()
    assert all(all(row) for row in r)


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=40_000), min_size=1, max_size=400), st.integers(1, 7))
def test_every_row_in_one_batch_of_at_most_n(spark, times, n):
    t0 = dt.datetime(2024, 1, 1)
    rows = [("t", i % 2, i, t0 + dt.timedelta(milliseconds=ms)) for i, ms in enumerate(times)]
    df = spark.createDataFrame(rows, "topic string, part_no int, msg_offset bigint, msg_time timestamp")
    b = count_batches(df, n=n).collect()
    assert len(b) == len(times)
    sizes = {}
    for r in b:
        sizes[(r["window_start"], r["batch_no"])] = sizes.get((r["window_start"], r["batch_no"]), 0) + 1
    assert max(sizes.values()) <= n
    # Only the last batch of a window may be short.
    last = {}
    for (w, k) in sizes:
        last[w] = max(last.get(w, -1), k)
    assert all(s == n for (w, k), s in sizes.items() if k != last[w])


field = st.sampled_from(["ann", "", " 41", "41", "x", "1e2", " 2 ", "NaN", "inf", "0100", '"e', 'f"', "\r"])


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.lists(field, max_size=9).map(",".join)), min_size=1, max_size=30))
def test_accepted_plus_rejected_is_the_input(spark, lines):
    df = parse_subscribers(topic_df(spark, topic_rows(lines)))
    rows = df.collect()
    assert len(rows) == len(lines)
    for r in rows:
        assert r["accepted"] == (r["reason"] is None)
        if not r["accepted"]:
            assert all(r[c] is None for c in ("name", "age", "sex", "tel", "networktime", "receive", "city"))
