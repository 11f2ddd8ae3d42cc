"""Find benchmark passages in documents, also when their parts were reordered.

Short runs of words that a document shares with a test item are the seeds. A
document whose seeds could cover enough of an item is compared by greedy string
tiling: the longest matches are found by running Karp-Rabin hashes, marked so
that no word is used twice, and the search goes on with shorter ones. The
document contains the item if the tiles cover enough of the item's words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamland.llm.tables import table
from streamland.llm.text_bytes import LETTER, Texts, slices, span_hash

WORD_BYTES = LETTER.copy()
WORD_BYTES[48:58] = True
STEP = np.uint64(0x9FB21C651E98DF25)
FILTER_BITS = 22
PRIME = (1 << 61) - 1
# Lower-case letters that share their capitals with others: ß is written SS, and i and ı can both be I.
SAME_CAPITALS = {"ß": "ss", "ς": "σ", "i\u0307": "i", "ı": "i"}
# Scripts written without spaces between words: each of their characters counts as a word.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}\u30FC]"
PUNCTUATION = r"[^\x00-\x7F\p{L}\p{M}\p{N}]+"
MATCH_TYPE = "array<struct<item_id:bigint,coverage:double,tiles:int>>"


def case_folded(text: Column) -> Column:
    """The text in lower case, whatever its script, with one spelling for letters that capitals do not tell apart."""
    folded = F.lower(text)
    for variant, kept in SAME_CAPITALS.items():
        folded = F.replace(folded, F.lit(variant), F.lit(kept))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(folded)


def spaced_words(text: Column) -> Column:
    """The text in one case, with its words apart: runs of letters and digits, or characters of unspaced scripts."""
    folded = case_folded(text)
    apart = F.regexp_replace(F.regexp_replace(folded, PUNCTUATION, " "), UNSPACED, " $0 ")
    return F.when(F.octet_length(text) == F.char_length(text), folded).otherwise(apart)


def word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every word of texts from ``spaced_words``."""
    starts, ends, owner = texts.runs(WORD_BYTES)
    return owner, span_hash(texts.sums(), starts, ends)


def seed_hashes(owner: np.ndarray, words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``length`` words inside one text."""
    count = max(0, len(words) - length + 1)
    value = np.zeros(count, np.uint64)
    for i in range(length):
        value = value * STEP + words[i : i + count]
    whole = np.flatnonzero(owner[:count] == owner[length - 1 : length - 1 + count])
    value = value[whole]
    return whole, value ^ value >> np.uint64(31)


def tile(item: list[int], text: list[int], shortest: int) -> list[int]:
    """Lengths of the greedy tiles of ``item`` in ``text``, both lists of word hashes.

    For each length from the longest possible down to ``shortest``, the runs of
    unmarked words of both sides are hashed by a rolling sum; equal runs are
    checked word by word and marked.
    """
    free_item, free_text = [True] * len(item), [True] * len(text)
    tiles: list[int] = []

    def runs(words: list[int], free: list[bool], length: int) -> Iterator[tuple[int, int]]:
        top, value, filled = pow(STEP_INT, length, PRIME), 0, 0
        for end, word in enumerate(words):
            if not free[end]:
                value = filled = 0
                continue
            value = (value * STEP_INT + word) % PRIME
            filled += 1
            if filled > length:
                value = (value - words[end - length] * top) % PRIME
            if filled >= length:
                yield end - length + 1, value

    length = min(len(item), len(text))
    while length >= shortest and sum(free_item) >= shortest:
        places: dict[int, list[int]] = {}
        for start, value in runs(text, free_text, length):
            places.setdefault(value, []).append(start)
        for start, value in list(runs(item, free_item, length)):
            for place in places.get(value, ()):
                if not all(free_item[start : start + length]):
                    break
                if all(free_text[place : place + length]) and item[start : start + length] == text[place : place + length]:
                    free_item[start : start + length] = free_text[place : place + length] = [False] * length
                    tiles.append(length)
        length -= 1
    return tiles


STEP_INT = int(STEP) % PRIME


class Items:
    """A block of test items, indexed by their seeds."""

    def __init__(self, ids: list[int], texts: list[str], shortest: int, coverage: float):
        self.ids, self.shortest, self.coverage = ids, shortest, coverage
        owner, words = np.empty(0, np.int64), np.empty(0, np.uint64)
        for first, some in slices(pa.array(texts, pa.large_string())):
            numbers, hashes = word_hashes(some)
            owner, words = np.concatenate([owner, numbers + first]), np.concatenate([words, hashes])
        bounds = np.searchsorted(owner, np.arange(len(ids) + 1))
        self.words = [words[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
        first, seeds = seed_hashes(owner, words, shortest)
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.item, self.place = seeds[order], owner[first][order], (first - bounds[owner[first]])[order]
        self.short = self.short_items(owner, words)
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.seeds & np.uint64((1 << FILTER_BITS) - 1)] = True

    def short_items(self, owner: np.ndarray, words: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """For each length below that of a seed, the sorted hashes of the items of so many words, and their numbers."""
        sizes = np.bincount(owner, minlength=len(self.ids))
        short = {}
        for length in np.unique(sizes[(sizes > 0) & (sizes < self.shortest)]).tolist():
            own = sizes[owner] == length
            first, hashes = seed_hashes(owner[own], words[own], length)
            order = np.argsort(hashes, kind="stable")
            short[length] = hashes[order], owner[own][first][order]
        return short

    def short_matches(self, owner: np.ndarray, words: np.ndarray) -> set[tuple[int, int]]:
        """Text and item number where all words of a short item stand in a row in the text."""
        found = set()
        for length, (hashes, items) in self.short.items():
            first, runs = seed_hashes(owner, words, length)
            low, high = np.searchsorted(hashes, runs), np.searchsorted(hashes, runs, "right")
            hit = low < high
            for text, a, b in np.unique(np.stack([owner[first[hit]], low[hit], high[hit]], axis=1), axis=0).tolist():
                found.update((text, item) for item in items[a:b].tolist())
        return found

    def matches(self, texts: Texts) -> list[list[dict]]:
        """For each text the items it contains, with the share of words covered and the number of tiles."""
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        owner, words = word_hashes(texts)
        for text, item in sorted(self.short_matches(owner, words)):
            found[text].append({"item_id": self.ids[item], "coverage": 1.0, "tiles": 1})
        first, seeds = seed_hashes(owner, words, self.shortest)
        maybe = np.flatnonzero(self.filter[seeds & np.uint64((1 << FILTER_BITS) - 1)])
        low, high = np.searchsorted(self.seeds, seeds[maybe]), np.searchsorted(self.seeds, seeds[maybe], "right")
        shared: dict[tuple[int, int], tuple[set[int], set[int]]] = {}
        for place, a, b in zip(first[maybe].tolist(), low.tolist(), high.tolist()):
            for entry in range(a, b):
                in_text, in_item = shared.setdefault((int(owner[place]), int(self.item[entry])), (set(), set()))
                in_text.update(range(place, place + self.shortest))
                in_item.update(range(int(self.place[entry]), int(self.place[entry]) + self.shortest))
        for (text, item), (in_text, in_item) in shared.items():
            own = self.words[item]
            # Tiles consist of shared seeds, so they cover no more than these.
            if len(in_item) < self.coverage * len(own):
                continue
            places = sorted(in_text)
            near: list[int] = []
            for i, place in enumerate(places):
                if i and place != places[i - 1] + 1:
                    near.append(-1)  # no word has this hash: runs end here
                near.append(int(words[place]))
            tiles = tile(own, near, self.shortest)
            if sum(tiles) >= self.coverage * len(own):
                found[text].append({"item_id": self.ids[item], "coverage": sum(tiles) / len(own), "tiles": len(tiles)})
        return found

    def column(self, text: Column) -> Column:
        """The items contained in a text column, as an array."""

        @F.arrow_udf(MATCH_TYPE)
        def contained(column: pa.Array) -> pa.Array:
            kind = pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.int32())]))
            return pa.array([hit for _, texts in slices(column) for hit in self.matches(texts)], kind)

        return contained(spaced_words(text))


def item_blocks(items: DataFrame, shortest: int, coverage: float, block_chars: int) -> Iterator[Items]:
    """Read the test items in blocks of at most ``block_chars`` characters (or one item)."""
    ids: list[int] = []
    texts: list[str] = []
    size = 0
    for row in items.filter("text IS NOT NULL").select("item_id", spaced_words(F.col("text")).alias("text")).toLocalIterator():
        if ids and size + len(row.text) > block_chars:
            yield Items(ids, texts, shortest, coverage)
            ids, texts, size = [], [], 0
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text)
    yield Items(ids, texts, shortest, coverage)


def contained_items(
    text: Column, items: DataFrame, shortest: int = 5, coverage: float = 0.5, block_chars: int = 4_000_000
) -> Column:
    """An array of the test items that a text contains: item_id, coverage and tiles.

    ``items`` has item_id and text. A match is a run of at least ``shortest``
    equal words, whatever their case and punctuation; an item is contained if
    non-overlapping matches cover at least ``coverage`` of its words. An item
    with fewer than ``shortest`` words is contained where all its words stand
    in a row, so an item of one word is in every text with that word. Each
    character of a script without spaces, such as Chinese, counts as a word.
    Null and empty texts contain nothing. Only a block of items is sent
    to the tasks at a time, and each document is compared with every block.
    """
    return F.concat(*[block.column(text) for block in item_blocks(items, shortest, coverage, block_chars)])


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that contain test items: doc_id, item_id, coverage, tiles; one row per pair."""
    hits = docs.select(docs["doc_id"], F.explode(contained_items(docs["text"], items)).alias("hit"))
    return hits.select("doc_id", "hit.*")


def clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no test item, with all their columns."""
    return docs.filter(F.size(contained_items(docs["text"], items)) == 0)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of ``benchmark`` in ``documents``."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
