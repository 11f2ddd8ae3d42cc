"""Sessions, landed events and merged profiles against plain loops over the same messages."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from hashlib import md5

import pytest

from streamland.operators.sessions import activity_sessions
from streamland.operators.spellings import PROFILE, merge_spellings
from streamland.plans import activity as jobs
from streamland.plans import inputs, profiler

FOLDERS = pytest.mark.parametrize("folder", ["sf001", "odd"])
ORDER = ("msg_time", "source", "part_no", "msg_offset")


def _messages(spark, tables):
    return sorted(set(inputs.activity(spark, tables).collect()), key=lambda r: tuple(r[c] for c in ORDER))


def _sessions(rows) -> Counter:
    times = defaultdict(lambda: defaultdict(set))
    for uuid, pkg, rectime in rows:
        if rectime is not None:
            times[uuid][rectime] |= {pkg} - {None}
    out = []
    for uuid, moments in times.items():
        session = []
        for at in sorted(moments):
            if session and at - session[-1] > 1_800_000:
                out.append((uuid, session))
                session = []
            session.append(at)
        out.append((uuid, session))
    return Counter((u, s[0], s[-1], len(s), len(set().union(*(times[u][at] for at in s)))) for u, s in out)


@FOLDERS
def test_sessions_equal_a_loop(spark, folder, request):
    tables = request.getfixturevalue(folder)
    rows = [(r.uuid, r.pkg, r.rectime) for r in _messages(spark, tables)]
    assert Counter(map(tuple, jobs.user_sessions(spark, tables).collect())) == _sessions(rows)


def test_sessions_at_the_edges(spark):
    # Made-up times: exact pauses, around 1970, and both ends of BIGINT.
    edge, pause = 2**63 - 1, 1_800_000
    times = [0, pause, 2 * pause + 1, -1, -pause, -2 * pause - 1, edge, edge - 5, -edge - 1, -edge + pause, None, 0]
    rows = [("u", "p" if i % 2 else None, t) for i, t in enumerate(times)]
    got = activity_sessions(spark.createDataFrame(rows, "uuid string, pkg string, rectime long"))
    assert Counter(map(tuple, got.collect())) == _sessions(rows)


@FOLDERS
def test_landed_events_equal_a_loop(spark, folder, request, tmp_dir):
    tables = request.getfixturevalue(folder)
    events = {}
    for r in _messages(spark, tables):
        fields = (r.uuid, r.pkg, r.channel, r.bdModel, r.rectime)
        key = fields if r.rectime is not None else (r.source, r.part_no, r.msg_offset)
        first, _, n = events.get(key, ((r.source, r.part_no, r.msg_offset, r.msg_time), fields, 0))
        events[key] = (first, fields, n + 1)

    def day(ms):
        try:
            return None if ms is None else str((dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)).date())
        except OverflowError:
            return None

    want = Counter((*first, *fields, n, day(fields[-1])) for first, fields, n in events.values())
    path = f"{tmp_dir}/events-{folder}"
    for _ in range(2):
        landed = jobs.run_event_lander(inputs.activity(spark, tables), path)
        assert Counter(map(tuple, landed.collect())) == want


def _plain(uuid: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in uuid.strip(" "))


@FOLDERS
def test_merged_profiles_equal_a_loop(spark, folder, request):
    tables = request.getfixturevalue(folder)
    messages = _messages(spark, tables)
    sent = Counter(md5(r.uuid.encode()).hexdigest() for r in messages)
    latest = defaultdict(dict)
    for r in messages:
        latest[_plain(r.uuid)] |= {a: r[a] for a in ("pkg", "channel", "bdModel") if r[a] is not None}
    users = defaultdict(list)
    for p in profiler.build_user_profiles(spark, tables).select(*PROFILE).collect():
        users[_plain(p.uuid) if p.uuid is not None else (p.rowkey,)].append(p)
    want = Counter()
    for user, same in users.items():
        main = min(same, key=lambda p: (-sent[p.rowkey], (p.uuid or "").encode(), p.rowkey)).asDict()
        if len(same) > 1:
            main |= latest[user]
            times = [p.registerTime for p in same if p.registerTime and p.registerTime.isascii() and p.registerTime.isdigit()]
            main["registerTime"] = min(times, key=int) if times else main["registerTime"]
            main["activeDates"] = ",".join(sorted({d for p in same for d in (p.activeDates or "").split(",") if d}))
        want[(*main.values(), len(same))] += 1
    got = jobs.merge_split_profiles(spark, tables)
    assert Counter(map(tuple, got.collect())) == want
    again = merge_spellings(got, inputs.activity(spark, tables))
    assert Counter(map(tuple, again.drop("merged").collect())) == Counter(map(tuple, got.drop("merged").collect()))
