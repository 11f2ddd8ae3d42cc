"""Every router view against the plain-Python rules, message by message."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from streamland.plans import router
from tests import brute_router as B


def _ms(t):
    return int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) if t.tzinfo is None else int(t.timestamp() * 1000)


def _order(m):
    return (m["msg_time"], m["part_no"], m["msg_offset"])


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    folder = f"{data_root}/{request.param}"
    msgs = sorted(B.messages(f"{folder}/router_messages.parquet"), key=_order)
    known = pq.read_table(f"{folder}/known_tables.parquet").to_pylist()
    return folder, msgs, known


def _utc(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _same_text(want, got_text):
    """String payloads compare as exact text, object payloads by JSON value."""
    if want is None or got_text is None:
        return want is None and got_text is None
    kind, v = want
    if kind == "s":
        return got_text == v
    return B.parse_cell_text(got_text) == want


def test_filter_and_decode(spark, case):
    folder, msgs, _ = case
    want = {}
    for m in msgs:
        passes, p, t, text = B.decode_fields(m["value"])
        if passes:
            want[(m["part_no"], m["msg_offset"])] = (p, t, text)
    rows = router.envelope_decode(spark, folder).collect()
    got = {(r.part_no, r.msg_offset): (r.project, r.table_name, r.data_text) for r in rows}
    assert len(rows) == len(got) and set(got) == set(want)
    for k, (p, t, text) in want.items():
        gp, gt, gtext = got[k]
        assert (gp, gt) == (p, t) and _same_text(text, gtext), k
    assert router.envelope_filter(spark, folder).count() == len(want)


def test_cell_views(spark, case):
    folder, msgs, known = case
    latest, writes, rows, daily, manifest = {}, Counter(), Counter(), Counter(), {}
    for m in msgs:
        reason, p, t, cells = B.classify(m["value"])
        if reason:
            continue
        ms = _ms(m["msg_time"])
        for k, v in cells.items():
            latest[(p, t, str(ms), k)] = B.cell_text(v)
            writes[(p, t, str(ms), k)] += 1
        rk = f'{ms}-{m["topic"]}-{m["part_no"]}-{m["msg_offset"]}'
        rows[(p, t, rk, tuple(sorted((k, B.cell_text(v)) for k, v in cells.items())))] += 1
        daily[(p, t, _utc(m["msg_time"]).date())] += 1
        e = manifest.setdefault((p, t), [0, 0, _utc(m["msg_time"])])
        e[0] += 1
        e[1] += len(cells)
    got_latest = {
        (r.project, r.table_name, r.rowkey, r.qualifier): (B.parse_cell_text(r.value), r.writes)
        for r in router.cells_latest(spark, folder).collect()
    }
    assert got_latest == {k: (v, writes[k]) for k, v in latest.items()}
    got_rows = Counter(
        (r.project, r.table_name, r.rowkey, tuple(sorted((k, B.parse_cell_text(v)) for k, v in r.cells.items())))
        for r in router.cell_row_view(spark, folder).collect()
    )
    assert got_rows == rows
    got_daily = Counter({(r.project, r.table_name, r.day): r.envelopes for r in router.destination_daily_volume(spark, folder).collect()})
    assert got_daily == daily
    names = {(k["namespace"], k["table_name"]) for k in known}
    spaces = {k["namespace"] for k in known}
    want_manifest = {
        d: (n, c, first, d in names, d[0] not in spaces) for d, (n, c, first) in manifest.items()
    }
    got_manifest = {
        (r.project, r.table_name): (r.envelopes, r.cells, r.first_msg_time, r.exists, r.new_namespace)
        for r in router.route_destination_manifest(spark, folder).collect()
    }
    assert got_manifest == want_manifest


def test_key_inventory(spark, case):
    folder, msgs, _ = case
    want = defaultdict(lambda: [0, 0])
    for m in msgs:
        keys = B.payload_keys(m["value"])
        if keys is None:
            continue
        p, t, nulls = keys
        for k, is_null in nulls.items():
            want[(p, t, k)][0] += 1
            want[(p, t, k)][1] += int(is_null)
    got = {(r.project, r.table_name, r.qualifier): [r.envelopes, r.null_values] for r in router.payload_key_inventory(spark, folder).collect()}
    assert got == dict(want)


def test_batch_views(spark, case):
    folder, msgs, _ = case
    by_window = defaultdict(list)
    by_dest = defaultdict(list)
    for m in msgs:
        passes, p, t, text = B.decode_fields(m["value"])
        if not passes:
            continue
        w = _ms(m["msg_time"]) // 10_000
        by_window[w].append((m, p, t, text))
        if p is not None and t is not None and B.NAME.fullmatch(p) and B.NAME.fullmatch(t):
            by_dest[(p, t, w)].append(m)
    want_items, want_writes = {}, Counter()
    for w, items in by_window.items():
        for i, (m, p, t, text) in enumerate(items):
            key = (w * 10_000, i // 100)
            want_items.setdefault(key, []).append((m["part_no"], m["msg_offset"], p, t, text))
            reason, rp, rt, cells = B.classify(m["value"])
            if reason is None:
                want_writes[key + (rp, rt)] += 1
    got_items = {
        (_ms(r.window_start), r.batch_no): [
            (x.part_no, x.msg_offset, x.project, x.table_name, x.data_text) for x in r["items"]
        ]
        for r in router.batch_collect(spark, folder).collect()
    }
    assert set(got_items) == set(want_items)
    for key, items in want_items.items():
        got = got_items[key]
        assert [i[:4] for i in got] == [i[:4] for i in items], key
        assert all(_same_text(w[4], g[4]) for w, g in zip(items, got)), key
    got_writes = Counter({
        (_ms(r.window_start), r.batch_no, r.project, r.table_name): r.envelopes
        for r in router.batch_destination_writes(spark, folder).collect()
    })
    assert got_writes == want_writes
    want_dest = Counter()
    for (p, t, w), ms in by_dest.items():
        for i, _ in enumerate(ms):
            want_dest[(p, t, w * 10_000, i // 100)] += 1
    got_dest = Counter({
        (r.project, r.table_name, _ms(r.window_start), r.batch_no): r.rows
        for r in router.count_batches_by_destination(spark, folder).collect()
    })
    assert got_dest == want_dest
