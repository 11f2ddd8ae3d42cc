"""Repaired envelopes against the plain-Python routing rules."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from streamland.operators.envelopes import decode_envelopes, repair_envelopes
from streamland.plans import router
from streamland.plans.inputs import topic
from tests import brute_router as B
from tests.topics import topic_df, topic_rows


def _repaired(value):
    """The reason and cells of a rejected message after repair."""
    env = B._object(value)
    if env is None:
        return "malformed", None, None, None
    fixed = {}
    for name in ("project", "table", "data"):
        alike = [name] if name in env else [k for k in env if k.isascii() and k.lower() == name]
        if len(alike) == 1:
            fixed[name] = env[alike[0]]
        if name != "data" and isinstance(fixed.get(name), str):
            fixed[name] = "".join(c.lower() if c.isascii() else c for c in fixed[name].strip(" "))
    return B.classify(json.dumps(fixed, default=float))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reprocessing_equals_the_rules(spark, folder, request, tmp_dir):
    tables = request.getfixturevalue(folder)
    cells, rejects = Counter(), Counter()
    for m in B.messages(f"{tables}/router_messages.parquet"):
        if B.classify(m["value"])[0] is None:
            continue
        reason, project, table, found = _repaired(m["value"])
        if reason:
            rejects[m["part_no"], m["msg_offset"], reason] += 1
            continue
        key = f'{int(m["msg_time"].timestamp() * 1000)}-{m["topic"]}-{m["part_no"]}-{m["msg_offset"]}'
        cells.update((project, table, key, k, B.cell_text(v)) for k, v in found.items() if v is not None)
    assert cells
    for _ in range(2):
        got = router.run_reprocessing(
            spark, topic(spark, tables, router.ROUTER_TOPIC), f"{tmp_dir}/cells", f"{tmp_dir}/rejects"
        )
        assert cells == Counter((r.project, r.table_name, r.rowkey, r.qualifier, B.parse_cell_text(r.value)) for r in got.collect())
        kept = spark.read.parquet(f"{tmp_dir}/rejects").collect()
        assert rejects == Counter((r.part_no, r.msg_offset, r.reason) for r in kept)


def test_what_can_be_repaired(spark):
    long = "7" * 45
    # Made-up envelopes with faults in keys and names.
    cases = [
        (f'{{"Project":" Shop ","TABLE":"T1","data":{{"A":{long}}}}}', None, {"A": long}),
        ('{"Project":"a","PROJECT":"b","table":"t","data":{"a":1}}', "missing key", None),
        ('{"project":null,"Project":"a","table":"t","data":{"a":1}}', "null name", None),
        ('{"project":"a","table":"a b","data":{"a":1}}', "invalid name", None),
        ('{"project":"a","table":"T","Data":"{\\"a\\":\\"x\\"}"}', None, {"a": "x"}),
        ("{broken", "malformed", None),
    ]
    repaired = repair_envelopes(topic_df(spark, topic_rows([value for value, _, _ in cases])))
    got = decode_envelopes(repaired).orderBy("msg_offset").collect()
    assert [r.reason for r in got] == [reason for _, reason, _ in cases]
    assert [r.cells for r in got if r.reason is None] == [c for _, reason, c in cases if reason is None]
