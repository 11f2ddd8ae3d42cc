"""Envelope validation and payload cells on hand-built messages."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import functions as F

from streamland.operators.envelopes import decode_envelopes, payload_cells, routable
from streamland.session import prepare
from tests.topics import topic_df, topic_rows

# Made-up envelopes covering each routing outcome.
MESSAGES = [
    ('{"project":"p","table":"t","data":{"a":1,"b":"x"}}', None, {"a": "1", "b": "x"}),
    ('{"project":"p","table":"t","data":"{\\"a\\":1}"}', None, {"a": "1"}),
    ('{"project":"p","table":"u","data":{"o":{"c":[1,2]},"n":null}}', None, {"o": '{"c":[1,2]}'}),
    ('{"project":"p","table":"t","data":{"a":12345678901234567890.123}}', None, {"a": "12345678901234567890.123"}),
    ('{"project":"p","table":"t","data":{"a":null,"a":2}}', None, {"a": "2"}),
    ('{"project":"p","table":"t","data":{}}', "no cells", None),
    ('{"project":null,"table":"t","data":{"a":1}}', "null name", None),
    ('{"project":"p;x","table":"t","data":{"a":1}}', "invalid name", None),
    ('{"project":"Shop","table":"t","data":{"a":1}}', "invalid name", None),
    ('{"project":"p","table":" page_view","data":{"a":1}}', "invalid name", None),
    ('{"project":"p","table":"t","data":[1]}', "bad payload", None),
    ('{"project":"p","table":"t","data":"not json"}', "bad payload", None),
    ('{"project":"p","table":"t","data":null}', "bad payload", None),
    ('{"Project":"p","table":"t","data":{}}', "missing key", None),
    ('{"table":"t","data":{"a":1}}', "missing key", None),
    ("{bad", "malformed", None),
    ("[1]", "malformed", None),
    (None, "malformed", None),
    ('  {"project":"p","table":"t","data":{"k":true}}  ', None, {"k": "true"}),
]


def test_reasons_and_cells(spark):
    prepare(spark)
    df = topic_df(spark, topic_rows([m for m, _, _ in MESSAGES]))
    dec = decode_envelopes(df).orderBy("msg_offset").collect()
    assert [r["reason"] for r in dec] == [r for _, r, _ in MESSAGES]
    for row, (_, reason, cells) in zip(dec, MESSAGES):
        if reason is None:
            assert dict(row["cells"]) == cells
    cells = payload_cells(routable(decode_envelopes(df)))
    assert cells.where(F.col("family") != "data").count() == 0
    keys = Counter(r["rowkey"] for r in cells.collect())
    # One row key per envelope, made of time, topic, partition and offset.
    assert sorted(keys) == sorted(
        f"{1709251200000 + i * 1000}-t-0-{i}" for i, (_, r, _) in enumerate(MESSAGES) if r is None
    )


def test_passing_keeps_null_values(spark):
    prepare(spark)
    df = topic_df(spark, topic_rows(['{"project":null,"table":null,"data":null}', '{"Project":1}']))
    got = [r["passes"] for r in decode_envelopes(df).orderBy("msg_offset").collect()]
    assert got == [True, False]


def test_router_creates_only_valid_missing_destinations(spark, tmp_dir):
    from streamland.plans.router import run_router

    prepare(spark)
    # Made-up envelopes: one new destination, one already listed, one rejected name.
    df = topic_df(spark, topic_rows([
        '{"project":"newns","table":"t1","data":{"a":1}}',
        '{"project":"shop","table":"page_view","data":{"a":2}}',
        '{"project":"Bad;ns","table":"t","data":{"a":3}}',
        '{"project":"shop","table":"fresh","data":{"a":4}}',
    ]))
    known = spark.createDataFrame([("shop", "page_view")], "namespace string, table_name string")
    cells = run_router(spark, df, f"{tmp_dir}/cells", f"{tmp_dir}/rejects", known, database_prefix="rt_")
    assert cells.count() == 3
    dbs = {d.name for d in spark.catalog.listDatabases()}
    assert {"rt_newns", "rt_shop"} <= dbs and not any("bad" in d for d in dbs)
    assert {t.name for t in spark.catalog.listTables("rt_shop")} == {"fresh"}
    assert spark.table("rt_newns.t1").count() == 1
    rejects = spark.read.parquet(f"{tmp_dir}/rejects")
    assert [r.reason for r in rejects.collect()] == ["invalid name"]


def test_numbers_of_any_length_keep_their_digits(spark):
    prepare(spark)
    whole, fraction, power = "1234567" * 6, "-0." + "123456789" * 6, "1.234567890123456789e5"
    # Made-up payloads; digits inside strings must stay strings.
    payloads = [
        (f'{{"a":{whole},"b":{fraction},"c":{power}}}', {"a": whole, "b": fraction, "c": power}),
        (f'{{"a":{{"x":[{whole},"{whole}",1]}}}}', {"a": f'{{"x":[{whole},"{whole}",1]}}'}),
        (f'{{"say \\"{whole}":"\\\\","b":"{whole}"}}', {f'say "{whole}': "\\", "b": whole}),
        (f'{{"a":1e999,"b":[1e999, {whole}]}}', {"a": "1e999", "b": f"[1e999,{whole}]"}),
        (f'{{"a":0{whole}}}', None),
        (f'{{"a":{whole}x}}', None),
        # Long texts: the search for numbers must not recurse.
        ('{"l":[' + '"t",' * 50_000 + f'{whole}]}}', {"l": "[" + '"t",' * 50_000 + f"{whole}]"}),
    ]
    texts = [f'{{"project":"p","table":"t","data":{data}}}' for data, _ in payloads]
    texts += [json.dumps({"project": "p", "table": "t", "data": data}) for data, _ in payloads]
    texts += [f'{{"project":{whole},"table":"t","data":{{"a":1}}}}', f'{{"project":"p","table":"t","data":{whole}}}']
    got = decode_envelopes(topic_df(spark, topic_rows(texts))).orderBy("msg_offset").collect()
    for row, (_, cells) in zip(got, payloads * 2):
        assert row["cells"] == cells
    assert [r["reason"] for r in got[len(payloads) * 2 :]] == ["invalid name", "bad payload"]
    assert got[-2]["project"] is None and got[-1]["data_text"] == whole
