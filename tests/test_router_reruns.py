"""The table router adds nothing when it runs again into the same folders."""

from __future__ import annotations

from collections import Counter

from streamland.plans.router import run_router
from tests.topics import topic_df, topic_rows


def test_second_run_adds_only_new_messages(spark, tmp_dir):
    # Made-up messages: envelopes for two destinations and rejects.
    texts = ['{"project":"p","table":"%03d","data":{"a":%d,"b":"x"}}' % (i % 2, i) for i in range(20)] + ["bad", None]
    rows = topic_rows(texts)

    def run(messages):
        cells = run_router(spark, topic_df(spark, messages), f"{tmp_dir}/cells", f"{tmp_dir}/rejects")
        return Counter(map(tuple, cells.collect())), spark.read.parquet(f"{tmp_dir}/rejects").count()

    run(rows[:10] + rows[20:21])
    first = run(rows)
    assert run(rows) == first
    cells, rejects = first
    assert sum(cells.values()) == len(cells) == 40 and rejects == 2
    assert {c[1] for c in cells} == {"000", "001"}
