"""What the search for repeated strings moves and leaves on disk."""

from __future__ import annotations

import random
import re
import time

from streamland.llm.repeated_spans import by_crowding, remove_repeats


def test_crowded_anchors_are_found_without_shuffling_strings(spark, capsys):
    strings = spark.createDataFrame([(i % 7 % 3, f"string {i}") for i in range(70)], "anchor long, body string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small, crowded = by_crowding(strings, 20)
        for part, anchors, rows in ((small, {1, 2}, 40), (crowded, {0}, 30)):
            part.explain()
            assert "SortMergeJoin" not in capsys.readouterr().out
            found = part.collect()
            assert ({r.anchor for r in found}, len(found)) == (anchors, rows)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def shuffles_on_disk(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return set(re.findall(r"shuffle_\d+", files.mkString(" ")))


def test_steps_leave_no_shuffle_files(spark):
    rng = random.Random(3)
    # Random letters made up for the test; every row holds the second text.
    texts = ["".join(rng.choices("abcdef ", k=400)) for _ in range(3)]
    rows = [(0, texts[0] + texts[1]), (1, texts[1]), (2, texts[1] + texts[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3, "doc_id").persist()
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    setting = spark.conf.get(key)
    docs.count()
    before = shuffles_on_disk(spark)
    cut = remove_repeats(docs)
    until = time.time() + 10
    while (left := shuffles_on_disk(spark) - before) and time.time() < until:
        time.sleep(0.1)
    assert not left
    assert spark.conf.get(key) == setting
    assert {r.doc_id: r.n_removed for r in cut.collect()} == {0: 400, 1: 400, 2: 400}
    docs.unpersist()
