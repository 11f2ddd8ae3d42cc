"""Router rejects and cells against a plain-Python version of the rules."""

from __future__ import annotations

from collections import Counter

import pytest

from streamland.plans import router
from tests import brute_router as B


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_router_matches_brute_force(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    exp_rejects, exp_cells, exp_groups = Counter(), Counter(), Counter()
    for m in B.messages(f"{folder}/router_messages.parquet"):
        reason, p, t, cells = B.classify(m["value"])
        if reason:
            exp_rejects[(m["part_no"], m["msg_offset"], reason)] += 1
            continue
        ms = int(m["msg_time"].timestamp() * 1000)
        rk = f'{ms}-{m["topic"]}-{m["part_no"]}-{m["msg_offset"]}'
        exp_groups[(p, t)] += 1
        for k, v in cells.items():
            exp_cells[(p, t, rk, k, B.cell_text(v))] += 1
    got_rejects = Counter(
        (r.part_no, r.msg_offset, r.reason) for r in router.envelope_rejects(spark, folder).collect()
    )
    got_cells = Counter(
        (r.project, r.table_name, r.rowkey, r.qualifier, B.parse_cell_text(r.value))
        for r in router.payload_cells(spark, folder).collect()
    )
    got_groups = Counter({(r.project, r.table_name): r.envelopes for r in router.route_groups(spark, folder).collect()})
    assert got_rejects == exp_rejects
    assert got_cells == exp_cells
    assert got_groups == exp_groups
    top = router.approx_top_destinations(spark, folder).collect()
    assert [r.envelopes_est for r in top] == sorted(exp_groups.values(), reverse=True)[: len(top)]


def test_accepted_plus_rejected_is_every_message(spark, sf001):
    total = len(B.messages(f"{sf001}/router_messages.parquet"))
    routed = router.cell_row_view(spark, sf001).count()
    rejected = router.envelope_rejects(spark, sf001).count()
    assert routed + rejected == total
