"""A hashed maximum-entropy language model, trained and applied as Spark jobs.

Words fall into classes by their endings. The model predicts the next word's
class with a softmax over features of the words before it (the last one, the
one before that alone, and the hashed pair), and the word within its class by
its relative frequency. Events are counted over the whole corpus first; the
distributed gradient steps then run over distinct contexts and not over tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamland.llm.tables import staged, table
from streamland.llm.text_bytes import SPACE, Texts, slices, span_hash

CLASSES = 128
END, START = CLASSES - 2, CLASSES - 1
PAIR_BUCKETS = 4096
ADDED = 0.1
ENTRIES_AT_ONCE = 1 << 20
WORD_EVENT, CONTEXT_EVENT = 0, 1


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, key and context of every token: a text's words, then one end.

    The low bits of a key are the token's class, the others its hash. A context
    holds the classes of the two tokens before.
    """
    starts, ends, owner = texts.runs(~SPACE)
    last = texts.data[ends - 1].astype(np.uint64)
    before = np.where(ends - starts > 1, texts.data[np.maximum(ends - 2, 0)], 0).astype(np.uint64)
    ending = (last * np.uint64(257) + before) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)
    hashes = span_hash(texts.sums(), starts, ends) & ~np.uint64(CLASSES - 1)
    place = np.arange(len(starts)) + owner
    finish = np.searchsorted(owner, np.arange(len(texts)), "right") + np.arange(len(texts))
    keys = np.empty(len(starts) + len(texts), np.uint64)
    keys[place] = hashes | ending % np.uint64(END)
    keys[finish] = END
    text = np.empty(len(keys), np.int64)
    text[place], text[finish] = owner, np.arange(len(texts))
    kinds = (keys & np.uint64(CLASSES - 1)).astype(np.int64)
    previous, earlier = np.full(len(keys), START), np.full(len(keys), START)
    previous[1:] = np.where(text[1:] == text[:-1], kinds[:-1], START)
    earlier[2:] = np.where(text[2:] == text[:-2], kinds[:-2], START)
    return text, keys, previous * CLASSES + earlier


def _count_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and of (context, class) pairs, combined within the task."""
    held: list[list[tuple[np.ndarray, np.ndarray]]] = [[], []]

    def combined(kind: int) -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate([np.empty(0, np.uint64), *[part[0] for part in held[kind]]])
        counts = np.concatenate([np.empty(0), *[part[1] for part in held[kind]]])
        distinct, place = np.unique(keys, return_inverse=True)
        return distinct, np.bincount(place, counts, len(distinct))

    def out(kind: int) -> pa.RecordBatch:
        keys, counts = combined(kind)
        columns = [np.full(len(keys), kind, np.int8), keys.view(np.int64), counts.astype(np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["kind", "key", "count"])

    for batch in batches:
        for _, texts in slices(batch.column("text")):
            _, keys, contexts = tokens(texts)
            events = contexts.astype(np.uint64) * np.uint64(CLASSES) + (keys & np.uint64(CLASSES - 1))
            for kind, values in ((WORD_EVENT, keys), (CONTEXT_EVENT, events)):
                held[kind].append(np.unique(values, return_counts=True))
                if sum(len(part[0]) for part in held[kind]) > ENTRIES_AT_ONCE:
                    held[kind] = [combined(kind)]
                    if len(held[kind][0][0]) > ENTRIES_AT_ONCE // 2:
                        yield out(kind)
                        held[kind] = []
    for kind in (WORD_EVENT, CONTEXT_EVENT):
        yield out(kind)


@dataclass
class ClassModel:
    """Softmax weights: a bias, and one row of class weights per feature value."""

    bias: np.ndarray
    previous: np.ndarray
    earlier: np.ndarray
    pair: np.ndarray

    @classmethod
    def empty(cls) -> ClassModel:
        return cls(*[np.zeros(shape, np.float32) for shape in ((1, CLASSES), (CLASSES, CLASSES), (CLASSES, CLASSES), (PAIR_BUCKETS, CLASSES))])

    def parts(self) -> list[np.ndarray]:
        return [self.bias, self.previous, self.earlier, self.pair]

    @staticmethod
    def features(contexts: np.ndarray) -> list[np.ndarray]:
        """The rows of each weight table that a context uses."""
        pair = (contexts.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(52)
        return [np.zeros(len(contexts), np.int64), contexts // CLASSES, contexts % CLASSES, pair.astype(np.int64)]

    def log_shares(self, contexts: np.ndarray) -> np.ndarray:
        """Natural log probability of every class after each context."""
        logits = sum(part[rows] for part, rows in zip(self.parts(), self.features(contexts)))
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def _gradient(model: ClassModel):
    """A task's part of the gradient of the log loss, as one binary row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, loss = ClassModel.empty().parts(), 0.0
        for batch in batches:
            keys, counts = (batch.column(name).to_numpy() for name in ("key", "count"))
            contexts, row = np.unique(keys // CLASSES, return_inverse=True)
            seen = np.zeros((len(contexts), CLASSES), np.float32)
            np.add.at(seen, (row, keys % CLASSES), counts)
            logs = model.log_shares(contexts)
            loss -= float((seen * logs).sum(dtype=np.float64))
            slope = np.exp(logs) * seen.sum(axis=1, keepdims=True) - seen
            for part, rows in zip(total, model.features(contexts)):
                np.add.at(part, rows, slope)
        flat = np.concatenate([part.ravel() for part in total])
        yield pa.RecordBatch.from_arrays([pa.array([loss]), pa.array([flat.tobytes()], pa.binary())], ["loss", "slope"])

    return run


def fit_classes(events: DataFrame, steps: int = 30, rate: float = 0.3, tasks: int = 8) -> ClassModel:
    """Fit the softmax by gradient steps; each step is one job over the counted events.

    ``events`` has key (context and class) and count. There are at most
    CLASSES**3 of them whatever the corpus, so a few tasks suffice.
    """
    spread = staged(events.select("key", "count").repartition(tasks, F.expr(f"key div {CLASSES}")), "context-events")
    total = spread.agg(F.sum("count")).first()[0]
    model = ClassModel.empty()
    if not total:
        return model
    means = [np.zeros_like(part) for part in model.parts()]
    squares = [np.zeros_like(part) for part in model.parts()]
    for step in range(1, steps + 1):
        flat = sum(
            np.frombuffer(row.slope, np.float32).astype(np.float64)
            for row in spread.coalesce(tasks).mapInArrow(_gradient(model), "loss double, slope binary").collect()
        )
        slopes = np.split((flat / total).astype(np.float32), np.cumsum([part.size for part in model.parts()])[:-1])
        for part, slope, mean, square in zip(model.parts(), slopes, means, squares):
            slope = slope.reshape(part.shape)
            mean += 0.2 * (slope - mean)
            square += 0.05 * (slope**2 - square)
            scale = np.sqrt(square / (1 - 0.95**step)) + 1e-9
            part -= rate * (1 - step / (steps + 1)) * mean / (1 - 0.8**step) / scale
    return model


def _score_texts(model: ClassModel, class_sizes: np.ndarray, frequent: np.ndarray, counts: np.ndarray):
    """One row per text: what can be said in the task, and the rarer words to look up."""
    logs = np.log10(counts + ADDED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column("text")):
                text, keys, contexts = tokens(texts)
                kinds = (keys & np.uint64(CLASSES - 1)).astype(np.int64)
                distinct, row = np.unique(contexts, return_inverse=True)
                shares = model.log_shares(distinct) / math.log(10) - np.log10(class_sizes)
                by_class = np.bincount(text, shares[row, kinds], len(texts))
                place = np.minimum(np.searchsorted(frequent, keys), max(len(frequent) - 1, 0))
                known = frequent[place] == keys if len(frequent) else np.zeros(len(keys), bool)
                sums = np.bincount(text[known], logs[place[known]], len(texts))
                order = np.lexsort((keys[~known], text[~known]))
                rare_text, rare = text[~known][order], keys[~known][order]
                new = np.ones(len(rare), bool)
                new[1:] = (rare[1:] != rare[:-1]) | (rare_text[1:] != rare_text[:-1])
                at = np.flatnonzero(new)
                times = np.diff(np.append(at, len(rare))).astype(np.int32)
                bounds = pa.array(np.searchsorted(rare_text[at], np.arange(len(texts) + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, len(texts)).cast(pa.int64()),
                        pa.array(np.bincount(text, minlength=len(texts))),
                        pa.array(np.bincount(text[known], minlength=len(texts))),
                        pa.array(sums),
                        pa.array(by_class),
                        pa.ListArray.from_arrays(bounds, pa.array(rare[at].view(np.int64))),
                        pa.ListArray.from_arrays(bounds, pa.array(times)),
                    ],
                    ["doc_id", "n_tokens", "n_frequent", "frequent_sum", "class_sum", "rare", "times"],
                )

    return run


TEXT_ROW = (
    "doc_id long, n_tokens long, n_frequent long, frequent_sum double, class_sum double, "
    "rare array<long>, times array<int>"
)


def score_texts(docs: DataFrame, training: DataFrame, frequent_share: float = 1e-6) -> DataFrame:
    """Learn from ``training`` and give the log10 probability of every text of ``docs``.

    Both need the column text, ``docs`` also doc_id; others are ignored. A-Z
    are lower-cased; the tokens of a text are its words (runs of other
    characters than ASCII white space) and one end. A null text counts as
    empty: its end is its only token. Words with more than ``frequent_share``
    of all training tokens (so at most 1 / frequent_share words) are sent to
    all tasks; the others are looked up by a join. Returns, one row per input
    row: doc_id, n_tokens, n_known (tokens met in training), train_tokens,
    base_score (log10 probability from token counts alone, 0.1 added to each)
    and score (that of the model).
    """
    counted = training.select("text").mapInArrow(_count_events, "kind byte, key long, count long")
    events = staged(counted.groupBy("kind", "key").agg(F.sum("count").alias("count")), "token-counts")
    words = events.filter(F.col("kind") == WORD_EVENT).select("key", "count")
    model = fit_classes(events.filter(F.col("kind") == CONTEXT_EVENT))

    by_class = words.groupBy((F.col("key").bitwiseAND(F.lit(CLASSES - 1))).alias("of")).agg(
        F.sum("count").alias("total"), F.count(F.lit(1)).alias("words")
    ).collect()
    total, distinct = sum(row.total for row in by_class), sum(row.words for row in by_class)
    # A class also keeps a place for words it has not met.
    class_sizes = np.full(CLASSES, ADDED)
    for row in by_class:
        class_sizes[row.of] += row.total + ADDED * row.words
    least = max(1, math.ceil(frequent_share * total))
    frequent = words.filter(F.col("count") >= least).toArrow()
    keys = frequent["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    step = _score_texts(model, class_sizes, keys[order], frequent["count"].to_numpy()[order])

    # The number is fixed once the rows are written.
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"]).mapInArrow(step, TEXT_ROW)
    texts = staged(texts.withColumn("number", F.monotonically_increasing_id()), "text-sums")
    rare = texts.select("number", F.explode(F.arrays_zip("rare", "times")).alias("word")).select(
        "number", F.col("word.rare").alias("rare"), F.col("word.times").alias("times")
    )
    found = rare.join(words.filter(F.col("count") < least).hint("shuffle_hash"), F.col("rare") == F.col("key"), "left")
    sums = found.groupBy(F.col("number").alias("of")).agg(
        F.sum(F.col("times") * F.log10(F.coalesce("count", F.lit(0)) + ADDED)).alias("rare_sum"),
        F.sum(F.when(F.col("count") > 0, F.col("times")).otherwise(0)).alias("n_rare"),
    )
    word_sum = F.col("frequent_sum") + F.coalesce("rare_sum", F.lit(0.0))
    return texts.drop("rare", "times").join(sums, F.col("number") == F.col("of"), "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (word_sum - F.col("n_tokens") * math.log10(total + ADDED * (distinct + 1))).alias("base_score"),
        (word_sum + F.col("class_sum")).alias("score"),
    )


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model learnt from nine tenths of them."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    scored = score_texts(docs, docs.filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), *[name for name in scored.columns if name != "doc_id"])
