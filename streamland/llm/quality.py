"""Text quality from a sparse ensemble of rules over simple statistics.

A random forest on the labelled documents proposes rules: every path from a
root to a node is a conjunction of thresholds. A lasso logistic regression over
all rules keeps few of them, and those are compiled to one Spark expression.
"""

from __future__ import annotations

import functools
import math
import operator
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamland.llm.tables import staged, table

SPACES = r"[\x20\x09-\x0D]+"
BRANCH = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")


def statistics(text: Column) -> Column:
    """A struct of statistics of a text; null counts as empty and gives zeros."""
    text = F.coalesce(text, F.lit(""))
    words = F.split(text, SPACES)
    chars = F.greatest(F.length(text), F.lit(1)).cast("double")
    count = F.size(words).cast("double")

    def share_of(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, "")) / chars

    return F.struct(
        F.log1p(F.length(text)).alias("log_length"),
        (F.length(text) / count).alias("chars_per_word"),
        (F.size(F.array_distinct(words)) / count).alias("distinct_words"),
        share_of(r"[^\p{Lu}]+").alias("capitals"),
        share_of(r"[\p{L}\p{N}\s]+").alias("symbols"),
        share_of(r"[^\p{N}]+").alias("digits"),
        share_of(r"[^\n]+").alias("line_ends"),
    )


STATISTICS = ("log_length", "chars_per_word", "distinct_words", "capitals", "symbols", "digits", "line_ends")


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions (statistic, '<=' or '>', threshold)."""

    conditions: tuple[tuple[str, str, float], ...]

    def holds(self) -> Column:
        tests = [F.col(name) <= value if sign == "<=" else F.col(name) > value for name, sign, value in self.conditions]
        return functools.reduce(operator.and_, tests)


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model over rules; ``score`` expects the statistics as columns."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...] = ()

    def score(self) -> Column:
        weights = [F.when(rule.holds(), weight).otherwise(0.0) for rule, weight in self.rules]
        return 1 / (1 + F.exp(-functools.reduce(operator.add, weights, F.lit(self.intercept))))


def tree_rules(tree: str) -> list[Rule]:
    """The rules of a tree in the text form that Spark ML prints: one per node below the root."""
    rules, path = [], []
    for line in tree.splitlines():
        if branch := BRANCH.match(line):
            depth, feature, sign, value = len(branch[1]), int(branch[2]), branch[3], float(branch[4])
            path = [step for step in path if step[0] < depth] + [(depth, (STATISTICS[feature], sign, value))]
            rules.append(Rule(tuple(condition for _, condition in path)))
    return rules


def fit_rules(rows: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.001) -> RuleEnsemble:
    """Fit the ensemble to rows with the statistics as columns and ``label`` (0 or 1).

    With labels of one kind only, the score is the share of label 1 (0.5
    without any rows), smoothed by one row of each kind.
    """
    count, positive = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < positive < count:
        return RuleEnsemble(math.log((positive + 1) / (count - positive + 1)))
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=7).fit(vectors)
    rules = list(dict.fromkeys(rule for tree in forest.trees for rule in tree_rules(tree.toDebugString)))
    if not rules:
        return RuleEnsemble(math.log(positive / (count - positive)))
    holds = F.array(*[rule.holds().cast("double") for rule in rules])
    lasso = LogisticRegression(regParam=penalty, elasticNetParam=1.0, standardization=False, maxIter=60)
    fitted = lasso.fit(rows.select("label", array_to_vector(holds).alias("features")))
    kept = [(rule, float(weight)) for rule, weight in zip(rules, fitted.coefficients.toArray()) if weight]
    return RuleEnsemble(float(fitted.intercept), tuple(kept))


def train(measured: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """Fit to documents with doc_id and the statistics, and labels with doc_id and label (null ignored)."""
    known = labels.filter("label IS NOT NULL").select(F.col("doc_id").alias("of"), F.col("label").cast("int").alias("label"))
    rows = measured.join(known, F.col("doc_id") == F.col("of")).select("label", *STATISTICS)
    return fit_rules(staged(rows, "quality-rows"))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from the labels and score every document: doc_id, score.

    ``docs`` needs doc_id and text, other columns are ignored. Null and empty
    texts are scored from their statistics like any other. One row per input row.
    """
    measured = staged(docs.select(docs["doc_id"], statistics(docs["text"]).alias("s")).select("doc_id", "s.*"), "statistics")
    return measured.select("doc_id", train(measured, labels).score().alias("score"))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose quality score is at least ``threshold``, with all their columns."""
    row = F.struct(*[docs[name] for name in docs.columns]).alias("row")
    measured = staged(docs.select(row, statistics(docs["text"]).alias("s")), "measured")
    model = train(measured.select("row.doc_id", "s.*"), labels)
    return measured.select("row", "s.*").filter(model.score() >= threshold).select("row.*")


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Quality labels of the documents that may be learnt from."""
    labels = table(spark, folder, "labels").filter(~held_out())
    return labels.select("doc_id", F.col("quality").alias("label"))


def held_out() -> Column:
    """True for the fifth of the documents that is kept for measuring."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labelled ones."""
    scored = score_quality(table(spark, folder, "documents"), training_labels(spark, folder))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
