"""Toxicity scores from a factorization machine over hashed terms.

Terms are words and word beginnings, hashed to 64 bits. Terms whose presence
depends on the label are chosen by a likelihood-ratio test; the machine learns
a weight for each of them and, through short factor vectors, a weight for each
pair that meets in a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamland.llm.tables import staged, table
from streamland.llm.text_bytes import LETTER, Texts, slices, span_hash

BEGINNINGS = (4, 5, 6)


def text_terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every term: words, and the first bytes of longer words."""
    starts, ends, owner = texts.runs(LETTER)
    sums = texts.sums()
    numbers, terms = [owner], [span_hash(sums, starts, ends)]
    for length in BEGINNINGS:
        longer = ends - starts > length
        numbers.append(owner[longer])
        terms.append(span_hash(sums, starts[longer], starts[longer] + length) ^ np.uint64(length))
    return np.concatenate(numbers), np.concatenate(terms)


@dataclass
class FactorizationMachine:
    """Known terms (sorted hashes), their weights and factors, and a bias."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, owner: np.ndarray, feature: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Score of each text and its factor sums, from the distinct features present in it."""
        single = np.bincount(owner, self.weights[feature], count)
        sums = np.stack([np.bincount(owner, column, count) for column in self.factors[feature].T], axis=1)
        squares = np.bincount(owner, (self.factors[feature] ** 2).sum(axis=1), count)
        return self.bias + single + 0.5 * ((sums**2).sum(axis=1) - squares), sums

    def present(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (text number, feature number) pairs of the known terms in the texts."""
        if not len(self.terms):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        owner, terms = text_terms(texts)
        place = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[place] == terms
        pairs = np.unique(owner[known] * len(self.terms) + place[known])
        return pairs // len(self.terms), pairs % len(self.terms)

    def score(self, text: Column) -> Column:
        """Probability of label 1 for a text column."""

        @F.arrow_udf("double")
        def probabilities(column: pa.Array) -> pa.Array:
            parts = [np.empty(0)]
            for _, texts in slices(column):
                logits, _ = self.logits(*self.present(texts), len(texts))
                parts.append(1 / (1 + np.exp(-np.clip(logits, -30, 30))))
            return pa.array(np.concatenate(parts))

        return probabilities(text)


def fit_machine(
    terms: np.ndarray, owner: np.ndarray, feature: np.ndarray, labels: np.ndarray, rank: int = 4, steps: int = 400
) -> FactorizationMachine:
    """Fit by full-batch adaptive gradient steps on the logistic loss with a small L2 penalty."""
    random = np.random.default_rng(7)
    share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    machine = FactorizationMachine(
        terms, float(np.log(share / (1 - share))), np.zeros(len(terms)), random.normal(0, 0.05, (len(terms), rank))
    )
    if not len(terms):
        return machine
    speeds = [1e-8, np.full(len(terms), 1e-8), np.full((len(terms), rank), 1e-8)]
    for _ in range(steps):
        logits, sums = machine.logits(owner, feature, len(labels))
        slope = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels) / len(labels)
        own = slope[owner]
        pair = own[:, None] * (sums[owner] - machine.factors[feature])
        gradients = [
            slope.sum(),
            np.bincount(feature, own, len(terms)) + 1e-6 * machine.weights,
            np.stack([np.bincount(feature, column, len(terms)) for column in pair.T], axis=1) + 1e-5 * machine.factors,
        ]
        for i, name in enumerate(("bias", "weights", "factors")):
            speeds[i] = speeds[i] + gradients[i] ** 2
            setattr(machine, name, getattr(machine, name) - 0.1 * gradients[i] / np.sqrt(speeds[i]))
    return machine


def _labelled_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text: its number, its label and its distinct terms."""
    for batch in batches:
        for first, texts in slices(batch.column("text")):
            owner, terms = text_terms(texts)
            order = np.lexsort((terms, owner))
            owner, terms = owner[order], terms[order]
            new = np.ones(len(terms), bool)
            new[1:] = (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])
            owner, terms = owner[new], terms[new].view(np.int64)
            ends = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(terms))
            yield pa.RecordBatch.from_arrays([batch.column("label").slice(first, len(texts)), lists], ["label", "terms"])


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_terms: int = 4096) -> FactorizationMachine:
    """Fit the machine on at most ``max_rows`` labelled documents, chosen by a hash of doc_id.

    ``docs`` has doc_id and text; ``labels`` has doc_id and label (0 or 1, null
    ignored). The bounds keep the fit small enough for one process; scoring
    has none. Without labelled rows the machine gives 0.5 for every text.
    """
    sample = (
        labels.filter(F.col("label").isNotNull() & F.col("doc_id").isNotNull())
        .orderBy(F.xxhash64(F.lit("sample"), "doc_id"), "doc_id", "label")
        .limit(max_rows)
        .select(F.col("doc_id").alias("of"), F.col("label").cast("int").alias("label"))
    )
    texts = docs.select(docs["doc_id"], docs["text"]).join(F.broadcast(sample), F.col("doc_id") == F.col("of"))
    rows = staged(texts.select("text", "label").mapInArrow(_labelled_terms, "label int, terms array<long>"), "labelled-terms")
    count, positive = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < positive < count:
        return fit_machine(np.empty(0, np.uint64), np.empty(0, int), np.empty(0, int), np.full(count, positive / max(count, 1)))

    # Likelihood ratio of "the term depends on the label" for each term.
    def log_part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    seen = rows.select("label", F.explode("terms").alias("term")).groupBy("term").agg(
        F.sum("label").cast("double").alias("with"), F.count(F.lit(1)).cast("double").alias("all")
    )
    share = positive / count
    ratio = 2 * (
        log_part(F.col("with"), F.col("all") * share) + log_part(F.col("all") - F.col("with"), F.col("all") * (1 - share))
    )
    chosen = seen.filter("all >= 3").withColumn("ratio", ratio).filter("ratio > 12").orderBy(F.desc("ratio"), "term").limit(max_terms)
    known = chosen.select("term").toArrow()["term"].to_numpy()
    terms = np.sort(known.view(np.uint64))
    wanted = F.array_intersect("terms", F.lit(known.tolist()).cast("array<long>"))
    data = rows.select("label", wanted.alias("terms")).toArrow()
    sizes = pc.list_value_length(data["terms"]).to_numpy()
    found = pc.list_flatten(data["terms"]).to_numpy().view(np.uint64)
    return fit_machine(
        terms, np.repeat(np.arange(len(sizes)), sizes), np.searchsorted(terms, found), data["label"].to_numpy().astype(float)
    )


def score_toxicity(docs: DataFrame, machine: FactorizationMachine, threshold: float = 0.3) -> DataFrame:
    """Score every text: doc_id, score, predicted (1 if score >= threshold).

    Null and empty texts have no terms and get the machine's bias. One row per
    input row; columns other than doc_id and text are ignored.
    """
    scored = docs.select(docs["doc_id"], machine.score(docs["text"]).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = table(spark, folder, "labels").filter(~held_out).select("doc_id", F.col("toxic").alias("label"))
    return score_toxicity(docs, train(docs, labels)).select("doc_id", held_out.alias("held_out"), "score", "predicted")
