"""Collocations: phrases whose words occur together far more often than apart.

Frequent phrases are mined by partitioning (SON). The texts are dealt to a
fixed number of shards. Every shard is mined completely, by all tasks together,
at a support lowered in proportion to the shard's share of the corpus: a phrase
that is frequent overall is frequent in some shard. What the shards found is
united, and a last pass over all texts counts every occurrence of each
candidate. Longer phrases are mined only where all their word pairs are
frequent in some shard.

What is known so far travels to the next pass as a bit table of fixed size. A
phrase that shares a bit with another may be mined or counted needlessly, and
falls out again by its exact count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamland.llm.tables import staged, table
from streamland.llm.text_bytes import MIX, Texts, slices, span_hash

SHARDS = 10
HELD_BYTES = 24 << 20
SLICE_BYTES = 2 << 20
TABLE_BITS = 27

BLANK = np.zeros(256, bool)
BLANK[[9, 32]] = True
BREAK = np.zeros(256, bool)
BREAK[[10, 11, 12, 13, *b".,;:!?"]] = True


class Phrases:
    """The words of some texts with single spaces between them, so that every phrase is a span of bytes."""

    def __init__(self, texts: Texts):
        blank = BLANK[texts.data]
        keep = ~blank
        keep[1:] |= ~blank[:-1]
        self.data = np.where(blank, np.uint8(32), texts.data)[keep]
        spaced = Texts(self.data, np.concatenate([[0], np.cumsum(keep)])[texts.bounds], lower=False)
        self.starts, self.ends, self.text = spaced.runs(~(BLANK | BREAK))
        self.sums = spaced.sums()
        # Words of the same text with no break between them have the same number here.
        self.piece = np.concatenate([[0], np.cumsum(BREAK[self.data])])[self.starts] + self.text

    def first_words(self, words: int) -> np.ndarray:
        """Where the phrases of so many words start."""
        count = max(0, len(self.starts) - words + 1)
        return np.flatnonzero(self.piece[:count] == self.piece[len(self.piece) - count :])

    def names(self, first: np.ndarray, words: int, languages: np.ndarray) -> np.ndarray:
        """Hashes of phrases; the same phrase has another hash in another language."""
        value = span_hash(self.sums, self.starts[first], self.ends[first + words - 1])
        value = (value ^ languages[self.text[first]]) * MIX
        return value ^ value >> np.uint64(32)

    def spelled(self, first: np.ndarray, words: int) -> pa.Array:
        """Phrases as text."""
        starts, ends = self.starts[first], self.ends[first + words - 1]
        bounds = np.concatenate([[0], np.cumsum(ends - starts)])
        places = np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], ends - starts)
        return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(bounds), pa.py_buffer(self.data[places])).cast("string")


def _cut(batch: pa.RecordBatch) -> Iterator[tuple[int, Phrases, np.ndarray]]:
    """The phrases of a batch a slice at a time, with the number of the first text and each text's language."""
    languages = batch.column("language").to_numpy(zero_copy_only=False).view(np.uint64)
    for first, texts in slices(batch.column("text"), slice_bytes=SLICE_BYTES):
        yield first, Phrases(texts), languages[first : first + len(texts)]


def _known(bits: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Whether the bit of each name is set."""
    slot = names >> np.uint64(64 - TABLE_BITS)
    return bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1) != 0


def _mine(sizes: range, pairs: Broadcast | None = None):
    """How often each phrase of ``sizes`` words occurs in each shard; with ``pairs``, only where all its pairs are known."""

    def counted(found: dict[int, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for shard, names in found.items():
            name, count = np.unique(np.concatenate(names), return_counts=True)
            columns = [pa.array(np.full(len(name), shard, np.int32)), pa.array(name.view(np.int64)), pa.array(count)]
            yield pa.RecordBatch.from_arrays(columns, ["shard", "name", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = {}, 0
        for batch in batches:
            shards = batch.column("shard").to_numpy(zero_copy_only=False)
            for start, phrases, languages in _cut(batch):
                shard = shards[start + phrases.text]
                if pairs:
                    first = phrases.first_words(2)
                    linked = np.zeros(len(shard) + 1, np.int64)
                    linked[first + 1] = _known(pairs.value, phrases.names(first, 2, languages))
                    linked = np.cumsum(linked)
                for words in sizes:
                    first = phrases.first_words(words)
                    if pairs:
                        first = first[linked[first + words - 1] - linked[first] == words - 1]
                    names = phrases.names(first, words, languages)
                    for one in np.unique(shard):
                        found.setdefault(int(one), []).append(names[shard[first] == one])
            held += batch.nbytes
            if held >= HELD_BYTES:
                yield from counted(found)
                found, held = {}, 0
        yield from counted(found)

    return run


def _count(bits: Broadcast, max_words: int):
    """Occurrences of every phrase whose bit is set; a row without a phrase counts the words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, phrases, languages in _cut(batch):
                words_of = np.bincount(phrases.text, minlength=len(languages))
                lang = batch.column("lang").slice(start, len(languages))
                nothing = pa.nulls(len(languages), pa.string())
                yield pa.RecordBatch.from_arrays([lang, nothing, pa.array(words_of)], ["lang", "phrase", "n"])
                for words in range(1, max_words + 1):
                    first = phrases.first_words(words)
                    name = phrases.names(first, words, languages)
                    known = _known(bits.value, name)
                    _, where, count = np.unique(name[known], return_index=True, return_counts=True)
                    first = first[known][where]
                    columns = [lang.take(pa.array(phrases.text[first])), phrases.spelled(first, words), pa.array(count)]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])

    return run


def _bit_table(names: DataFrame) -> Broadcast:
    """A table of 2**TABLE_BITS bits with the bit of every name set; its size doesn't depend on their number."""
    slot = F.shiftrightunsigned("name", 64 - TABLE_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int"))
    words = names.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(1 << (TABLE_BITS - 6), np.uint64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return names.sparkSession.sparkContext.broadcast(bits)


def frequent_phrases(docs: DataFrame, min_count: int = 100, max_words: int = 5, shards: int = SHARDS) -> DataFrame:
    """Count the phrases of up to ``max_words`` words that occur at least ``min_count`` times in a language.

    Needs lang and text. Returns lang, phrase, n; the row of a language with a
    null phrase holds its number of words.
    """
    lang = F.coalesce(docs["lang"].cast("string"), F.lit("und"))
    shard = F.pmod(F.xxhash64(docs["text"]), F.lit(shards)).cast("int")
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("language"), shard.alias("shard"), docs["text"])
    size = dict(texts.groupBy("shard").agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).collect())
    corpus = max(1, sum(size.values()))
    support = F.array(*[F.lit(max(1, -(-min_count * size.get(i, 0) // corpus))) for i in range(shards)])

    def mined(sizes: range, pairs: Broadcast | None = None) -> DataFrame:
        found = texts.select("language", "shard", "text").mapInArrow(_mine(sizes, pairs), "shard int, name long, n long")
        often = found.groupBy("shard", "name").agg(F.sum("n").alias("n")).filter(F.col("n") >= F.get(support, F.col("shard")))
        return staged(often.select("name"), "mined-phrases")

    names = mined(range(1, min(max_words, 2) + 1))
    if max_words > 2:
        names = names.unionByName(mined(range(3, max_words + 1), _bit_table(names)))
    counted = texts.select("lang", "language", "text").mapInArrow(
        _count(_bit_table(names), max_words), "lang string, phrase string, n long"
    )
    total = counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return staged(total.filter(F.col("phrase").isNull() | (F.col("n") >= min_count)), "frequent-phrases")


def collocations(docs: DataFrame, min_count: int = 100, max_words: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of each language.

    Needs lang and text; other columns are ignored. A null lang is ``und``, a
    null text is empty. A-Z are lower-cased; ASCII punctuation that ends a
    clause and line ends cut a text into pieces, spaces and tabs cut those into
    words. A phrase of ``a`` occurrences is cut in two wherever that shows it
    weakest: score is 1000 * a * n / (l * r), rounded down, for parts that
    occur l and r times among n words (ties: the first cut). A phrase that
    always stands inside one longer frequent phrase is left out. Returns lang,
    rank, phrase, a, l, r, n, score, ordered within a language by score, a
    (both falling) and phrase. No frequent phrases, no rows.
    """
    frequent = frequent_phrases(docs, min_count, max_words)
    parts = frequent.filter("phrase IS NOT NULL")
    words = F.size(F.split("phrase", " ", -1))
    phrases = parts.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).filter("words > 1")
    # A phrase inside a longer one has an extension by one word that occurs as often.
    inner = F.array(
        F.expr("substring_index(phrase, ' ', words - 1)"),
        F.expr("substring_index(phrase, ' ', 1 - words)"),
    )
    covered = phrases.filter("words > 2").select("lang", F.explode(inner).alias("phrase"), "a")
    cuts = phrases.join(covered, ["lang", "phrase", "a"], "left_anti").select(
        "*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")
    )
    cuts = cuts.select(
        "*",
        F.expr("substring_index(phrase, ' ', cut)").alias("first"),
        F.expr("substring_index(phrase, ' ', cut - words)").alias("rest"),
    )
    left = parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    size = frequent.filter("phrase IS NULL").select("lang", "n")
    exact = {name: F.col(name).cast("decimal(19,0)") for name in "alrn"}
    score = F.call_function("div", exact["a"] * exact["n"] * 1000, exact["l"] * exact["r"])
    scored = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).join(size, "lang").withColumn("score", score)
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))
    found = weakest.select("lang", "phrase", "a", "at.l", "at.r", "n", "at.score")
    # The first of a language are among the first of its parts, so no task ranks all of its phrases.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = found.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(tasks)))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    for group in (["lang", "part"], ["lang"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).filter(F.col("rank") <= top)
    return found.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language of ``documents``."""
    return collocations(table(spark, folder, "documents"))
