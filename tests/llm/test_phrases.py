"""Collocations against plain counting of all phrases; texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from streamland.llm import phrases

COLUMNS = "doc_id long, text string, lang string, phrase string, n string"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text)


def expected(rows: list[tuple], min_count: int, top: int) -> set[tuple]:
    counts: dict[str, Counter] = {}
    for _, text, lang, *_ in rows:
        count = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            count[()] += len(words)
            count.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    result = set()
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        inside = {
            p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and count[p[i:j]] == a
        }
        scored = []
        for p, a in often.items():
            if p not in inside:
                score, cut = min((1000 * a * count[()] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:cut]], count[p[cut:]]))
        for rank, (score, a, name, left, right) in enumerate(sorted(scored)[:top], 1):
            result.add((lang, rank, name.decode(), -a, left, right, count[()], -score))
    return result


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    usual = ["in the end", "New York city", "a a a a", "où est\tle", "one  two three four five six", "x"]
    texts = []
    for _ in range(150):
        parts = [rng.choice(usual) if rng.random() < 0.5 else rng.choice("abcdefgh") for _ in range(rng.randrange(60))]
        texts.append("".join(part + rng.choice([" ", " ", " ", "\t ", ", ", ".\n", "\v", "\xa0"]) for part in parts))
    texts += [None, "", " ", "?!", "in the end " * 3000]
    return [(i, text, rng.choice(["en", "fr", None, "und"]), "p", "n") for i, text in enumerate(texts)] + [(1, texts[1], "en", None, None)]


@pytest.mark.parametrize("min_count, top", [(20, 2000), (2, 7)])
def test_collocations_equal_plain_counts(spark, rows, min_count, top):
    docs = spark.createDataFrame(rows, COLUMNS).repartition(3)
    got = phrases.collocations(docs, min_count, top=top).collect()
    assert {tuple(row) for row in got} == expected(rows, min_count, top)


def test_any_number_of_shards_finds_the_same(spark, rows):
    docs = spark.createDataFrame(rows, COLUMNS).repartition(2)
    whole, small = (set(map(tuple, phrases.frequent_phrases(docs, 20, 5, size).collect())) for size in (1, 40))
    assert whole == small


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], COLUMNS)).count() == 0
    assert phrases.collocations(spark.createDataFrame([(1, None, None, None, None)], COLUMNS)).count() == 0


def test_scores_beyond_64_bits_are_exact(spark, monkeypatch):
    many = 3 * 10**14 + 7
    counts = [("en", None, 9 * many), ("en", "big", many + 2), ("en", "deal", many + 1), ("en", "big deal", many)]
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *_: spark.createDataFrame(counts, "lang string, phrase string, n long"))
    row = phrases.collocations(spark.createDataFrame([], COLUMNS)).first()
    assert row.score == 1000 * many * 9 * many // ((many + 2) * (many + 1))
