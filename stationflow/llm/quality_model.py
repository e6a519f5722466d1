"""Text quality by a sparse ensemble of readable rules.

Shallow trees are grown on simple statistics of labelled texts.  Every path
from a root becomes a rule, a conjunction such as "under 2 % capitals and over
60 % distinct words".  Logistic regression with an L1 penalty then weights
the rules and drops most of them.  The rules left are compiled into one Spark
column expression, so scoring needs no model at hand.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.language import held_out, sampling_chance
from stationflow.session import stored
from stationflow.sources.tables import load_table

# Labelled rows used for fitting, at most about so many.
SAMPLE = 20_000
TREES = 24
DEPTH = 3
PENALTY = 0.002
SEED = 11

STATISTICS = (
    "word_chars", "distinct_words", "repeated_next", "repeated_lines", "line_words",
    "capitals", "digits", "symbols", "exclamations", "stops",
)
_CAPITALS = bytes(range(65, 91))
_DIGITS = b"0123456789"
_SYMBOLS = rb"#$%&*+/<=>@\^_`{|}~[]"
_EXCLAMATIONS = b"!?"
_STOPS = b".,;:"

# Lowest (exclusive) and highest value of a statistic, by its position.
Rule = tuple[tuple[int, float, float], ...]


def text_statistics(text: bytes | None) -> list[float]:
    """The ``STATISTICS`` of a whole UTF-8 text, none of which grows with its length; all 0 for a text without words."""
    words = text.split() if text else []
    if not words:
        return [0.0] * len(STATISTICS)
    n, size = len(words), sum(map(len, words))
    lines = [line for line in text.split(b"\n") if line.strip()]

    def share(chars: bytes, of: int) -> float:
        return (len(text) - len(text.translate(None, chars))) / of

    return [size / n, len(set(words)) / n, sum(map(eq, words, words[1:])) / n, 1 - len(set(lines)) / len(lines),
            min(n / len(lines), 1_000.0), share(_CAPITALS, size), share(_DIGITS, size), share(_SYMBOLS, size),
            share(_EXCLAMATIONS, n), share(_STOPS, n)]


def with_statistics(documents: DataFrame) -> DataFrame:
    """Replace ``text`` by ``statistics``, an array of doubles in the order of ``STATISTICS``."""
    @F.pandas_udf("array<double>")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(t) for t in texts])

    return documents.withColumn("statistics", compute(F.col("text").cast("binary"))).drop("text")


def _paths(node: object, bounds: dict[int, tuple[float, float]]) -> Iterator[Rule]:
    """Rules of all nodes below a tree's ``node``, which the path with ``bounds`` leads to."""
    if bounds:
        yield tuple((i, low, high) for i, (low, high) in sorted(bounds.items()))
    if node.subtreeDepth():
        at, cut = node.split().featureIndex(), node.split().threshold()
        low, high = bounds.get(at, (-math.inf, math.inf))
        yield from _paths(node.leftChild(), bounds | {at: (low, min(high, cut))})
        yield from _paths(node.rightChild(), bounds | {at: (max(low, cut), high)})


def _holds(rule: Rule) -> Column:
    met = F.lit(True)
    for at, low, high in rule:
        value = F.col("statistics")[at]
        met = met & (value > low if low > -math.inf else F.lit(True)) & (value <= high if high < math.inf else F.lit(True))
    return met


@dataclass
class RuleEnsemble:
    """Weighted rules; the score is the logistic function of the weights of the rules that hold."""

    rules: list[tuple[Rule, float]]
    intercept: float

    def score(self) -> Column:
        """Score from 0 to 1 as an expression over the column ``statistics``."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(_holds(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))

    def describe(self) -> list[str]:
        """The rules in words, heaviest first."""
        def part(at: int, low: float, high: float) -> str:
            return (f"{low:.4g} < " if low > -math.inf else "") + STATISTICS[at] + (f" <= {high:.4g}" if high < math.inf else "")

        return [f"{weight:+.3f} if " + " and ".join(part(*p) for p in rule) for rule, weight in sorted(self.rules, key=lambda x: -abs(x[1]))]


def fit_rules(examples: DataFrame, sample: int = SAMPLE) -> RuleEnsemble:
    """Fit on ``statistics`` and ``label`` (0 or 1; other rows are left out) of about ``sample`` rows at most.

    With one kind of label only, every text gets the label's share, held off
    0 and 1 by one imagined row of each; without labels, one half.
    """
    examples = examples.where(F.col("label").isin(0, 1)).withColumn("label", F.col("label").cast("double"))
    counts = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    if len(counts) < 2:
        return RuleEnsemble([], math.log((counts.get(1.0, 0) + 1) / (counts.get(0.0, 0) + 1)))
    chosen = examples.where(sampling_chance(examples, "statistics") < sample / sum(counts.values()))
    rows = stored(chosen.select("statistics", "label"), "quality-examples")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, minInstancesPerNode=5, featureSubsetStrategy="sqrt", seed=SEED)
    trees = forest.fit(rows.select("label", array_to_vector("statistics").alias("features"))).trees
    rules = sorted({rule for tree in trees for rule in _paths(tree._java_obj.rootNode(), {})})
    if not rules:
        return RuleEnsemble([], math.log(counts[1.0] / counts[0.0]))
    met = F.array(*[_holds(rule).cast("double") for rule in rules])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=60)
    model = lasso.fit(stored(rows.select("label", array_to_vector(met).alias("features")), "quality-rules"))
    return RuleEnsemble([(rule, float(w)) for rule, w in zip(rules, model.coefficients) if w], float(model.intercept))


def documents_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones."""
    documents = load_table(spark, data_dir, "documents").select("doc_id", "text")
    measured = stored(with_statistics(documents), "text-statistics")
    out = held_out(F.col("doc_id"), 3, 1)
    labels = load_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    score = fit_rules(measured.where(~out).join(labels, "doc_id")).score()
    return measured.select("doc_id", out.alias("held_out"), score.alias("score")).select(
        "*", (F.col("score") >= 0.5).cast("int").alias("predicted"))
