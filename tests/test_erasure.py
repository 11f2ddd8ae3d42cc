"""Erasing users against a plain search of every row."""

from __future__ import annotations

import re
from hashlib import md5

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from streamland.operators.erasure import users_named, without_users
from streamland.plans import erasure
from streamland.sources.topics import read_table

ID = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")


def _texts(value):
    if isinstance(value, str):
        yield value.lower()
    elif isinstance(value, Row):
        for part in value:
            yield from _texts(part)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_erasure_equals_a_search(spark, folder, request):
    tables = request.getfixturevalue(folder)
    last = {}
    for r in sorted(read_table(spark, tables, "active_day_ops").collect(), key=lambda r: r.op_seq):
        user = (r.uuid or "").strip(" ").lower()
        if r.op in ("add", "remove") and r.day and ID.fullmatch(user):
            last.setdefault(user, {})[r.day] = r.op
    gone = {user for user, days in last.items() if set(days.values()) == {"remove"}}
    keys = {md5(user.encode()).hexdigest(): user for user in gone}
    want = set()
    for name in erasure.TABLES:
        rows, erased, users = read_table(spark, tables, name).collect(), 0, set()
        for row in rows:
            text = "\n".join(_texts(row))
            found = {m.group(1) for m in re.finditer(f"(?=({ID.pattern}))", text)} & gone
            found |= {keys[row.rowkey]} if "rowkey" in row and row.rowkey in keys else set()
            erased += bool(found)
            users |= found
        want.add((name, len(rows), erased, len(rows) - erased, len(users)))
    assert gone
    assert set(map(tuple, erasure.erase_requested_users(spark, tables).collect())) == want


def test_ids_inside_other_text(spark):
    # Made-up ids: in capitals, inside longer text, and two that share characters.
    one, two = "0a0a0a0a-1111-2222-3333-44445555aaaa", "5555aaaa-1111-2222-3333-444455556666"
    texts = [one.upper(), f"ff{one}ff", one + two[8:], "nobody", None, one[:-1], "nobody"]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, value string")
    for user, kept in ((one, {3, 4, 5, 6}), (two, {0, 1, 3, 4, 5, 6})):
        named = users_named(table, spark.createDataFrame([(user,)], "user string"))
        assert {r.n for r in without_users(table, named).collect()} == kept


def test_users_are_not_collected_to_find_their_rows(spark, capsys):
    # Made-up ids of users and of messages.
    ids = spark.range(40).select(F.expr("format_string('%08x-0000-0000-0000-000000000000', id)").alias("user"))
    table = ids.select(F.col("user").alias("value"))
    named = users_named(table, ids.where("user < '00000010'"))
    for frame in (named, without_users(table, named)):
        frame.explain()
        assert "Broadcast" not in capsys.readouterr().out
    assert without_users(table, named).count() == 24
