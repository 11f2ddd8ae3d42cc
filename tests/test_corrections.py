"""Day corrections of the profile table against a plain loop over the change log."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

from streamland.plans import profiler
from streamland.sources.topics import read_table


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_corrections_equal_a_loop(spark, folder, request, tmp_dir):
    tables = request.getfixturevalue(folder)
    changes = read_table(spark, tables, "active_day_ops")
    last = {}
    for row in sorted(changes.collect(), key=lambda r: r.op_seq):
        if row.op in ("add", "remove") and row.uuid is not None and row.day:
            last[row.uuid, row.day] = row.op
    by_key: dict[str, list] = {}
    for (uuid, day), op in last.items():
        by_key.setdefault(hashlib.md5(uuid.encode()).hexdigest(), []).append((uuid, day, op))

    before = profiler.build_user_profiles(spark, tables)
    want = Counter()
    for row in before.collect():
        value = row.asDict()
        if row.rowkey in by_key:
            days = {day for day in (row.activeDates or "").split(",") if day}
            days |= {day for _, day, op in by_key[row.rowkey] if op == "add"}
            days -= {day for _, day, op in by_key[row.rowkey] if op == "remove"}
            value["activeDates"] = ",".join(sorted(days))
        want[tuple(value.values())] += 1
    after = profiler.run_corrections(spark, before, changes, f"{tmp_dir}/once", f"{tmp_dir}/unmatched")
    assert Counter(map(tuple, after.collect())) == want
    known = {row.rowkey for row in before.select("rowkey").collect()}
    unmatched = {(r.uuid, r.day, "add" if r.added else "remove") for r in spark.read.parquet(f"{tmp_dir}/unmatched").collect()}
    assert unmatched == {change for key, found in by_key.items() if key not in known for change in found}
    again = profiler.run_corrections(spark, after, changes, f"{tmp_dir}/twice", f"{tmp_dir}/unmatched2")
    assert Counter(map(tuple, again.collect())) == want
