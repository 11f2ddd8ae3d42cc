"""Published tables against the plain-Python router rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from streamland.operators.envelopes import decode_envelopes, routable
from streamland.plans import router
from streamland.sinks.wide import column_names, publish_tables
from streamland.sources.topics import TOPIC_SCHEMA
from tests.brute_router import classify, messages


def _kind(values: list) -> str:
    if all(isinstance(v, bool) for v in values):
        return "boolean"
    if all(isinstance(v, (int, Decimal)) and not isinstance(v, bool) for v in values):
        exact = [Decimal(v).normalize() for v in values]
        places = max(max(0, -v.as_tuple().exponent) for v in exact)
        whole = max(len(str(abs(int(v)))) if int(v) else 0 for v in exact)
        if not places and all(-(2**63) <= v < 2**63 for v in exact):
            return "integer"
        if whole + places <= 38:
            return "decimal"
    return "text"


def _expected(rows: list[dict]) -> set[tuple]:
    sizes, columns = {}, {}
    for row in rows:
        reason, project, table, cells = classify(row["value"])
        if reason is None:
            sizes[project, table] = sizes.get((project, table), 0) + 1
            for key, value in cells.items():
                columns.setdefault((project, table, key), []).append(value)
    result = set()
    for (project, table, key), values in columns.items():
        kind = _kind(values)
        numbers = [float(v) for v in values] if kind in ("integer", "decimal") else [None]
        result.add((project, table, key, kind, sizes[project, table], len(values), min(numbers), max(numbers)))
    return result


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_published_columns_equal_plain_rules(spark, folder, request):
    tables = request.getfixturevalue(folder)
    got = {tuple(r) for r in router.publish_destination_tables(spark, tables).collect()}
    assert got == _expected(messages(f"{tables}/router_messages.parquet"))


def test_types_are_the_narrowest_that_hold_all_values(spark, tmp_dir):
    # Made-up payloads; Id and id differ only in case, and "a b" isn't a plain name.
    payloads = [
        '{"whole":1.0,"big":12345678901234567890,"price":0.10,"mixed":1,"flag":true,"Id":1,"id":"x","a b":[1, 2]}',
        '{"whole":-3e2,"big":1,"price":1234567.8901,"mixed":true,"flag":false,"long":123456789012345678901234567890123456789}',
        '{"tiny":1e-7,"huge":1e300,"rowkey":"mine","mixed":null}',
    ]
    rows = [
        ("t", 0, i, dt.datetime(2024, 3, 1), None, '{"project":"p","table":"007","data":%s}' % text)
        for i, text in enumerate(payloads)
    ]
    routed = routable(decode_envelopes(spark.createDataFrame(rows, TOPIC_SCHEMA)))
    report = publish_tables(spark, routed, f"{tmp_dir}/out", "wide_test_").collect()
    assert {tuple(r) for r in report} == _expected([{"value": r[5]} for r in rows])
    table = spark.table("wide_test_p.`007`")
    types = dict(table.dtypes)
    assert types["whole"] == "bigint" and types["big"] == "decimal(20,0)" and types["price"] == "decimal(11,4)"
    assert {f.metadata.get("comment") for f in table.schema.fields} >= {"Id", "id", "a b", "rowkey"}
    assert table.select("rowkey").distinct().count() == 3
    assert sorted(r.whole for r in table.where("whole IS NOT NULL").collect()) == [-300, 1]


def test_column_names_survive_folded_case():
    assert column_names(["id", "Id", "ID_2", "a b", "a_b", "rowkey", ""]) == {
        "": "_", "ID_2": "ID_2", "Id": "Id", "a b": "a_b", "a_b": "a_b_2", "id": "id_3", "rowkey": "rowkey_2"
    }
