"""Near copies by word shingles, against comparing all sets; texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from streamland.llm import minhash

COLUMNS = "doc_id long, text string, node string, place long, set string"


def shingles(text: str | None, size: int) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def made_up_rows() -> list[tuple]:
    """Families of copies with some words changed, so that likeness spreads around the limit, and odd texts."""
    rng = random.Random(8)
    texts = [None, "", " \t\n", "one", "One", "one two", "two one", "a b c", "Ünï çödé", "Ünï  çödé", "x " * 5000]
    for _ in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(4, 150))]
        for _ in range(rng.randrange(1, 25)):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = f"n{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    return [(i, text, "x", 5, "y") for i, text in enumerate(texts)] + [(3, "one", None, None, None), (None, "no id", None, None, None)]


@pytest.mark.parametrize("limits", [{}, {"bucket_sets": 3, "meeting_shingles": 3000}])
def test_groups_equal_brute_force(spark, limits):
    rows = made_up_rows()
    sets = {row[0]: shingles(row[1], 3) for row in rows if row[0] is not None}
    group = {i: i for i in sets}
    near = {
        i: [j for j in sets if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])] + [i] for i in sets
    }
    for _ in sets:
        group = {i: min(group[j] for j in near[i]) for i in sets}
    docs = spark.createDataFrame(rows, COLUMNS).repartition(3)
    got = minhash.group_by_shingles(docs, 3, 85, **limits).collect()
    assert len(got) == len(rows)
    for row in got:
        if row.doc_id is not None:
            want = (len(sets[row.doc_id]), group[row.doc_id], group[row.doc_id] == row.doc_id)
            assert (row.n_shingles, row.component_id, row.kept) == want
    assert [(r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id is None] == [(1, None, True)]


def test_no_documents_and_no_words(spark):
    nothing = spark.createDataFrame([], COLUMNS)
    assert minhash.group_by_shingles(nothing).count() == 0
    blank = spark.createDataFrame([(1, None), (2, "")], "doc_id int, text string")
    assert sorted(map(tuple, minhash.group_by_shingles(blank).collect())) == [(1, 0, 1, True), (2, 0, 2, True)]


def test_batches_rarely_lose_similar_pairs():
    rng = np.random.default_rng(1)
    matching = rng.random((20_000, minhash.HASHES)) < 0.85
    signs = np.concatenate([np.zeros((1, minhash.HASHES), np.uint8), np.where(matching, 0, 1).astype(np.uint8)])
    rows = np.arange(1, len(signs))
    assert minhash.likely_similar(signs, 85, 1e-7)(np.zeros_like(rows), rows).all()
    unlike = np.where(rng.random(signs.shape) < 0.5, 0, 1).astype(np.uint8)
    assert not minhash.likely_similar(np.concatenate([signs[:1], unlike]), 85, 1e-7)(np.zeros_like(rows), rows).any()
