"""Backlog incidents against a sweep over every message."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from streamland.operators.backlog import backlog_incidents
from streamland.plans import audit
from streamland.sources.topics import read_table

GRACE = dt.timedelta(seconds=60)


def _sweep(rows) -> Counter:
    spans = defaultdict(list)
    for topic, part, came, read in rows:
        if read > came + GRACE:
            spans[topic, part].append((came + GRACE, read))
    out = Counter()
    for key, found in spans.items():
        groups = []
        for start, end in sorted(found):
            if not groups or start > max(e for _, e in groups[-1]):
                groups.append([])
            groups[-1].append((start, end))
        for group in groups:
            peak = max(sum(s <= at < e for s, e in group) for at, _ in group)
            wait = max((e - s + GRACE) // dt.timedelta(milliseconds=1) for s, e in group)
            out[(*key, group[0][0], max(e for _, e in group), len(group), peak, wait)] += 1
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_incidents_equal_a_sweep(spark, folder, request):
    tables = request.getfixturevalue(folder)
    columns = ("topic", "part_no", "msg_offset", "msg_time", "recv_time")
    messages = set(map(tuple, read_table(spark, tables, "router_intake").select(*columns).collect()))
    got = audit.router_backlog_incidents(spark, tables)
    assert Counter(map(tuple, got.collect())) == _sweep([(t, p, came, read) for t, p, _, came, read in messages])


def test_touching_and_long_incidents(spark):
    # Made-up readings: spans that touch, wait exactly a minute, and last over several hours.
    rng, start = random.Random(5), dt.datetime(2024, 3, 1)
    rows = [("t", 0, start + dt.timedelta(seconds=s), start + dt.timedelta(seconds=s + w)) for s, w in [(0, 70), (10, 80), (200, 60), (300, 61)]]
    for _ in range(300):
        came = start + dt.timedelta(minutes=rng.randrange(3000), microseconds=rng.randrange(5))
        rows.append(("t", 1, came, came + dt.timedelta(seconds=rng.choice([5, 60, 61, 90, 900, 20_000]))))
    reads = spark.createDataFrame(rows, "topic string, part_no int, msg_time timestamp, recv_time timestamp")
    assert Counter(map(tuple, backlog_incidents(reads).collect())) == _sweep(rows)
