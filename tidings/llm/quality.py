"""A quality classifier made of rules over simple statistics of a text.

Decision trees are fitted on labelled texts, and every path from a root is a
rule: a few bounds on statistics that hold together.  A logistic regression
with a lasso penalty weighs the rules and drops most of them.  What remains
is compiled into one column expression, so scoring needs no Python worker
and anyone can read why a text has its score.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.stored import stored
from tidings.sources.tables import read_table

#: Labelled texts that the rules are learned from, at most.
SAMPLE_TEXTS = 20_000
TREES = 24
#: Bounds in a rule, at most.
DEPTH = 3
#: Strength of the lasso penalty, and the steps to weigh the rules, at most.
PENALTY = 0.002
STEPS = 30


class Rule(NamedTuple):
    """``bounds`` are ``(statistic, above, threshold)``: the statistic lies above the threshold, or else at or below it."""

    bounds: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0


class RuleModel(NamedTuple):
    """The log odds of good quality are ``intercept`` plus the weights of the rules that hold."""

    intercept: float
    rules: tuple[Rule, ...]


def statistics(text: Column) -> dict[str, Column]:
    """What rules may speak of, by name; a null text counts as empty, and an empty one has 0 everywhere."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    chars = F.greatest(F.char_length(text), F.lit(1))
    words, lines = F.split(F.trim(text), r"\s+"), F.split(text, r"\n+")

    def share(pattern: str) -> Column:
        """The share of characters in runs of ``pattern``."""
        return 1 - F.char_length(F.regexp_replace(text, pattern, "")) / chars

    found = {
        "chars": F.log1p(F.char_length(text)),
        "word_length": F.char_length(text) / F.size(words),
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "capitals": share(r"\p{Lu}+"),
        "digits": share(r"\p{N}+"),
        "punctuation": share(r"[.,;:!?'\"()-]+"),
        "symbols": share(r"[^\p{L}\p{N}\s.,;:!?'\"()-]+"),
    }
    return {name: F.when(F.char_length(text) > 0, value.cast("double")).otherwise(0.0) for name, value in found.items()}


def holds(rule: Rule) -> Column:
    """Whether a row of statistics meets all bounds of ``rule``."""
    found = F.lit(True)
    for name, above, threshold in rule.bounds:
        found &= F.col(name) > threshold if above else F.col(name) <= threshold
    return found


def _paths(tree: str, names: list[str]) -> set[tuple[tuple[str, bool, float], ...]]:
    """All paths from the root of a printed tree, those that end inside it included."""
    found, path = set(), []
    for depth, feature, sign, threshold in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", tree, re.MULTILINE):
        path = [*path[:len(depth) - 2], (names[int(feature)], sign == ">", float(threshold))]
        found.add(tuple(sorted(path)))
    return found


def fit_rules(labelled: DataFrame, trees: int = TREES, depth: int = DEPTH, penalty: float = PENALTY) -> RuleModel:
    """Learn from ``labelled``: a column ``quality`` (0 or 1) and those that :func:`statistics` names.

    Where only one label is there, it is the answer for every text; without
    any the score is 0.5.
    """
    counts = {row["quality"]: row["count"] for row in labelled.groupBy("quality").count().collect()}
    if not (counts.get(0) and counts.get(1)):
        return RuleModel(30.0 * (bool(counts.get(1)) - bool(counts.get(0))), ())
    names = [c for c in labelled.columns if c != "quality"]
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(labelled)
    forest = RandomForestClassifier(labelCol="quality", numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=11).fit(vectors)
    rules = [Rule(bounds) for bounds in sorted({path for tree in forest.trees for path in _paths(tree.toDebugString, names)})]
    columns = [f"rule{i}" for i in range(len(rules))]
    held = labelled.select("quality", *(holds(rule).cast("double").alias(c) for rule, c in zip(rules, columns)))
    chosen = LogisticRegression(labelCol="quality", elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=STEPS).fit(
        VectorAssembler(inputCols=columns, outputCol="features").transform(held))
    return RuleModel(float(chosen.intercept), tuple(
        Rule(rule.bounds, float(weight)) for rule, weight in zip(rules, chosen.coefficients.toArray()) if weight))


def quality_score(model: RuleModel) -> Column:
    """How likely a row of statistics is of good quality, from 0 to 1."""
    odds = sum((F.when(holds(rule), rule.weight).otherwise(0.0) for rule in model.rules), F.lit(model.intercept))
    return 1 / (1 + F.exp(-odds))


def learners() -> Column:
    """True for the documents whose labels may teach; a fixed third is held out by a checksum of ``doc_id``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 != 1, F.lit(False))


def labelled_statistics(docs: DataFrame, labels: DataFrame, texts: int = SAMPLE_TEXTS) -> DataFrame:
    """The statistics and ``quality`` of at most ``texts`` labelled documents, chosen by a hash of their ids."""
    chosen = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality").distinct().orderBy(
        F.xxhash64("doc_id"), "doc_id", "quality").limit(texts)
    # The bound on the sample bounds what is broadcast.
    texts_of = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return stored(texts_of.select("quality", *(c.alias(name) for name, c in statistics(F.col("text")).items())), "labelled")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality, learned from the labelled documents that are not held out."""
    docs = read_table(spark, root, "documents")
    model = fit_rules(labelled_statistics(docs, read_table(spark, root, "labels").where(learners())))
    found = docs.select("doc_id", *(c.alias(name) for name, c in statistics(F.col("text")).items()))
    scored = found.select("doc_id", (~learners()).alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
