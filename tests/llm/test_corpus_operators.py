"""Corpus operators against brute-force versions on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import textwrap

import numpy as np
import pytest

from streamland.llm import decontamination, exact_dedup, language_model, licenses, mixing, repeated_spans, simhash, token_counts
from streamland.llm import quality, toxicity
from streamland.llm.components import components
from streamland.llm.suffix_sort import sorted_order

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "tu", "re") for b in ("na", "so", "ver", "dil", "pok", "ust")]
COLUMNS = "doc_id long, text string, source string, size string, digest string, score string"


def made_up_text(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Odd rows on purpose: nulls, empty and blank texts, copies, near copies, shared passages, one long text."""
    rng = random.Random(3)
    texts = [made_up_text(rng, rng.randrange(1, 120)) for _ in range(60)]
    passage = made_up_text(rng, 45)
    texts += [f"{made_up_text(rng, 20)} {passage} {made_up_text(rng, 20)}" for _ in range(6)]
    texts += [texts[0]] * 5 + [None, "", " \t\n", "be " * 150, "Ünï çödé 漢字 " * 30, made_up_text(rng, 8000)]
    rows = [(i, text, rng.choice(["b", "a", None]), "x", "y", "z") for i, text in enumerate(texts)]
    return rows + [(None, "no id", "a", None, None, None), (3, texts[3], "a", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def test_copies(spark, docs, rows, nothing):
    index = exact_dedup.create_index(spark, buckets=4)
    got = {(r.doc_id, r.text_sha256): r for r in exact_dedup.find_copies(docs, index, "first").collect()}
    for doc_id, text, *_ in rows:
        same = [r[0] for r in rows if (r[1] or "") == (text or "")]
        row = got[doc_id, hashlib.sha256((text or "").encode()).hexdigest()]
        keep = max((i for i in same if i is not None), default=None)
        assert (row.keep_id, row.group_size, row.kept) == (keep, len(same), doc_id == keep)
    assert exact_dedup.new_documents(docs, index, "second").count() == 0
    # A run whose result was never written is repeated under its name and loses nothing.
    index = exact_dedup.create_index(spark)
    exact_dedup.new_documents(docs, index, "first")
    kept = exact_dedup.new_documents(docs, index, "first")
    assert kept.columns == docs.columns
    assert kept.count() == len({r[1] or "" for r in rows}) == spark.table(index).count()
    later = spark.createDataFrame([(900, rows[0][1]), (901, "not seen before")], "doc_id long, text string")
    assert [r.doc_id for r in exact_dedup.new_documents(later, index, "second").collect()] == [901]
    assert exact_dedup.find_copies(nothing, index, "third").count() == 0


@pytest.mark.parametrize("limit", [50_000, 1])
def test_repeated_strings(docs, rows, limit):
    size = repeated_spans.WINDOW
    data = [(r[1] or "").encode() for r in rows]
    seen: dict[bytes, int] = {}
    for text in data:
        for i in range(len(text) - size + 1):
            seen[text[i : i + size]] = seen.get(text[i : i + size], 0) + 1
    want = []
    for row, text in zip(rows, data):
        cut = bytearray(len(text))
        for i in range(len(text) - size + 1):
            if seen[text[i : i + size]] > 1:
                cut[i : i + size] = b"\1" * size
        runs = sum(cut[i] and not (i and cut[i - 1]) for i in range(len(cut)))
        kept = bytes(byte for byte, gone in zip(text, cut) if not gone)
        want.append((row[0], len(text), sum(cut), runs, hashlib.sha256(kept).hexdigest()))
    got = [tuple(r) for r in repeated_spans.remove_repeats(docs, limit).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_suffix_sort_orders_long_common_prefixes():
    rng = random.Random(5)
    texts = [b"a" * rng.randrange(90, 110) + bytes(rng.choices(b"ab\0", k=rng.randrange(12))) for _ in range(300)]
    assert [texts[i] for i in sorted_order(texts)] == sorted(texts)


def test_simhash_groups(docs, rows, nothing):
    prints = {r[0]: simhash.fingerprint(r[1]) for r in rows if r[0] is not None}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    for row in simhash.group_by_simhash(docs).filter("doc_id IS NOT NULL").collect():
        assert (row.fingerprint, row.component_id) == (f"{prints[row.doc_id]:016x}", group[row.doc_id])
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    # The text without doc_id is like no other, so it stays as well.
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(group.values()))
    assert kept.count() == len(set(group.values())) + 1
    assert simhash.group_by_simhash(nothing).count() == simhash.one_of_each_group(nothing).count() == 0


def test_bit_sliced_links_equal_counted_bits():
    rng = np.random.default_rng(2)
    values = rng.integers(0, 1 << 63, 40, dtype=np.uint64).repeat(10)
    values ^= np.uint64(1) << rng.integers(0, 64, len(values), dtype=np.uint64)
    values ^= np.uint64(1) << rng.integers(0, 64, len(values), dtype=np.uint64)
    keys = np.sort(rng.integers(0, 3, len(values)))
    group = np.arange(len(values))
    near = (np.bitwise_count(values[:, None] ^ values) <= 3) & (keys[:, None] == keys)
    for _ in values:
        group = np.where(near, group, len(values)).min(axis=1)
    assert (simhash.linked(keys, values, 3) == group).all()


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (7, 7)], "a long, b long")
    got = dict(components(links).collect())
    assert got == {i: 0 for i in range(41)} | {99: 99, 100: 99}


def test_mix_reaches_targets(docs, rows, nothing):
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows)
    assert all(0 <= r.taken <= 3 * r.size for r in got)
    for size, target in {(r.source_size, r.target) for r in got}:
        taken = sum(r.taken for r in got if r.source_size == size)
        assert abs(taken - target) <= max(2, size / 500)
    assert abs(sum({r.source_size: r.target for r in got}.values()) - sum(r.size for r in got)) < 1e-6
    assert mixing.mix_sources(nothing).count() == 0


def test_every_part_of_the_mix_is_near_the_target_shares(spark):
    texts = [(i, "some words " * 5, "abc"[i % 3]) for i in range(1200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    mix = [(r.source, r.mix_words, r.mix_position) for r in mixing.mixed_documents(docs).collect()]
    assert [position for *_, position in mix] == sorted(position for *_, position in mix)
    taken = {(r.doc_id, r.taken) for r in mixing.mix_sources(docs).collect()}
    assert sum(words for _, words, _ in mix) == sum(words for _, words in taken)
    for first in range(0, len(mix) - 120, 120):
        part = mix[first : first + 120]
        for source, share in zip("abc", (1 / 6, 2 / 6, 3 / 6)):
            assert abs(sum(words for of, words, _ in part if of == source) / sum(words for _, words, _ in part) - share) < 0.05


def test_licenses(spark):
    mit = "Copyright (c) 2020 A. Person\n" + licenses.KNOWN_TEXTS[0][1].upper().replace(",", " ,")
    texts = [(1, mit), (2, "some text\nlicensed under the apache licence version 2.0\nmore"), (3, None), (4, "MIT"), (5, "")]
    found = licenses.find_licenses(spark.createDataFrame(texts, "doc_id long, text string"), licenses.known_digests(spark))
    assert {(r.doc_id, r.license_id, r.whole_text) for r in found.collect()} == {(1, "MIT", True), (2, "Apache-2.0", False)}


def test_full_licenses_are_found_whole_and_inside_documents(spark):
    full = dict(reversed(licenses.KNOWN_TEXTS[-30:]))
    apache = next(text for name, text in licenses.KNOWN_TEXTS if name == "Apache-2.0" and len(text) > 9000)
    mit = textwrap.fill(licenses.KNOWN_TEXTS[0][1], 37)
    comment = "#!/bin/sh\n" + textwrap.indent(mit, "# ") + "\necho done"
    gpl = "Our terms:\n" + textwrap.fill(full["GPL-2.0"], 90) + "\nThat is all.\n\n" + mit
    texts = [(1, apache), (2, comment), (3, gpl), (4, full["BSD-2-Clause"]), (5, mit[:-20] + "\nand more")]
    found = licenses.find_licenses(spark.createDataFrame(texts, "doc_id long, text string"), licenses.known_digests(spark)).collect()
    got = {(r.doc_id, r.license_id, r.whole_text) for r in found if r.whole_text or r.doc_id != 1}
    assert got == {(1, "Apache-2.0", True), (2, "MIT", False), (3, "GPL-2.0", False), (3, "MIT", False), (4, "BSD-2-Clause", True)}
    assert [r.line for r in found if r.doc_id == 2] == [2]


def test_reordered_benchmark_passage_is_found(spark):
    rng = random.Random(9)
    item = [f"word{i}" for i in range(40)]
    moved = item[20:] + ["and", "then"] + item[:20]
    texts = [(1, f"{made_up_text(rng, 30)} {' '.join(moved).upper()}."), (2, " ".join(item[:12])), (3, None), (4, made_up_text(rng, 90))]
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), items).collect()
    assert [(r.doc_id, r.item_id, r.coverage, r.tiles) for r in found] == [(1, 7, 1.0, 2)]


def test_benchmark_passage_in_accented_capitals_is_found(spark):
    item = "die größte straße führt über zwölf brücken zum schönen café"
    texts = spark.createDataFrame([(1, f"so: {item.upper()}!"), (2, item.title()), (3, "ÜBER ZWÖLF")], "doc_id long, text string")
    found = decontamination.find_leaks(texts, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert sorted((r.doc_id, r.coverage) for r in found.collect()) == [(1, 1.0), (2, 1.0)]


def test_short_and_unspaced_benchmark_items_are_found(spark):
    long = "今天天气很好我们一起去公园散步吧"
    items = [(1, "Forty-two apples"), (2, long), (3, "東京"), (4, "?!"), (5, "forty two apples more")]
    texts = [(1, "forty two apples"), (2, f"他说：「{long[:8]}，{long[8:]}。」"), (3, "I like 東京タワー"), (4, "two apples, forty"), (5, "")]
    found = decontamination.find_leaks(
        spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert sorted((r.doc_id, r.item_id, r.coverage) for r in found.collect()) == [(1, 1, 1.0), (2, 2, 1.0), (3, 3, 1.0)]


def test_token_counts_equal_the_library(spark, docs, rows, tmp_dir):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    odd = ["a  b", " x", "x ", "don't  stop\n\n now", "<|endoftext|> a<|endoftext|>", "  a   b", "1 2 3"]
    more = spark.createDataFrame([(1000 + i, text) for i, text in enumerate(odd)], "doc_id long, text string")
    every = docs.select("doc_id", "text").union(more)
    want = sorted(len(library.encode(r[1] or "", add_special_tokens=False)) for r in [*rows, *enumerate(odd)])
    for _ in range(2):  # the second time from the cache
        assert sorted(r.n_tokens for r in token_counts.count_tokens(every, path, f"{tmp_dir}/cache").collect()) == want


def test_likelihood_counts(docs, rows):
    texts = [((r[1] or "").lower().split() if (r[1] or "").isascii() else None) for r in rows]
    got = language_model.score_texts(docs, docs)
    by_id = {r.doc_id: r for r in got.collect()}
    assert by_id[1].n_tokens == by_id[1].n_known == len(texts[1]) + 1
    assert by_id[1].train_tokens == sum(r.n_tokens for r in got.collect())
    assert sum(r.score for r in by_id.values()) > sum(r.base_score for r in by_id.values())


def test_classifiers_learn_and_handle_missing_labels(spark, nothing):
    rng = random.Random(4)
    good = [(i, made_up_text(rng, 60), 1) for i in range(0, 120, 2)]
    poor = [(i, "### $$$ " * 30 + "vilewordx " * (i % 3 + 1), 0) for i in range(1, 120, 2)]
    rows = spark.createDataFrame(good + poor, "doc_id long, text string, label int")
    docs, labels = rows.select("doc_id", "text"), rows.select("doc_id", "label")
    scores = dict(quality.score_quality(docs, labels).select("doc_id", "score").collect())
    assert all((scores[i] > 0.5) == (label == 1) for i, _, label in good + poor)
    machine = toxicity.train(docs, labels.selectExpr("doc_id", "1 - label AS label"))
    flags = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, machine).collect()}
    assert all(flags[i] == 1 - label for i, _, label in good + poor)
    none = labels.filter("false")
    assert {r.score for r in quality.score_quality(docs, none).collect()} == {0.5}
    assert toxicity.score_toxicity(nothing, toxicity.train(docs, none)).count() == 0
