"""Filter rules whose cutoffs come with a limit on how many good texts they reject.

A rule rejects a text when a measure, such as its share of symbols, is above a
cutoff.  Cutoffs get stricter together along a path of levels: at a level of
0.002 each lies where 0.2 % of the good texts of a tuning set exceed it.  For
each stratum, labelled texts that took no part in the tuning then decide how
far to go.  A level passes if the exact binomial bound on its false rejections
is within the risk allowed; testing runs from lax to strict and stops at the
first failure, so that the levels need no correction among themselves.  The
error allowed is shared out among the strata (Bonferroni), so all their
guarantees hold at once.
"""

from __future__ import annotations

import io
import math
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.session import stored
from stationflow.sources.tables import load_table

MAX_RISK = 0.01
ERROR = 0.05
LEVELS = (0.0, 0.0005, 0.001, 0.002, 0.004, 0.008, 0.016)
MIN_WORDS = 50
WINDOW = 3
_SPACE = b" \t\n\x0b\f\r"
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(65, 91))
_ANY_SPACE = re.compile(b"[" + _SPACE + b"]")
_BLOCK = 1 << 22
# An odd multiplier, so that the order of the words in a window matters.
_MIX = np.int64(0x5851F42D4C957F2D)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_exclamations")


def _word_hashes(data: bytes) -> np.ndarray:
    """A hash of every word in order, taken block by block: a long text never becomes one long list."""
    found, start = [np.zeros(0, np.int64)], 0
    while start < len(data):
        cut = _ANY_SPACE.search(data, start + _BLOCK)
        end = cut.end() if cut else len(data)
        found.append(np.fromiter(map(hash, data[start:end].split()), np.int64))
        start = end
    return np.concatenate(found)


def _in_repeated_windows(words: np.ndarray) -> int:
    """How many words lie in a window of ``WINDOW`` words that occurs more than once."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    windows = np.zeros(n, np.int64)
    for i in range(WINDOW):
        windows = windows * _MIX + words[i:i + n]
    order = np.argsort(windows)
    same = np.diff(windows[order]) == 0
    again = np.zeros(n, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for i in range(WINDOW):
        covered[i:i + n] |= again
    return int(covered.sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of a whole text, all 0 if it is null.

    Words end at ASCII white space.  A line counts as repeated if it has a
    word and an earlier line is the same; a word, if a window of three words
    around it occurs more than once.  Words and lines are compared by 64-bit hashes.
    """
    if not text:
        return (0,) * len(COUNTS)
    data = text.encode("utf-8", "replace")
    words = _word_hashes(data)

    def count(chars: bytes) -> int:
        return len(data) - len(data.translate(None, chars))

    n_lines, lines = 0, set()
    for line in io.BytesIO(data):
        if line.strip(_SPACE):
            n_lines += 1
            lines.add(hash(line.removesuffix(b"\n")))
    return (len(words), len(text) - count(_SPACE), count(_SYMBOLS), n_lines - len(lines), _in_repeated_windows(words),
            n_lines, count(_CAPITALS), count(b"!"))


def with_counts(documents: DataFrame) -> DataFrame:
    """Replace ``text`` by the ``COUNTS``, long columns; input columns with their names are replaced."""
    @F.pandas_udf(", ".join(f"{name} long" for name in COUNTS))
    def compute(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_counts(t) for t in texts], columns=COUNTS)

    counted = documents.drop(*COUNTS).withColumn("__counts", compute("text"))
    return counted.select(*(c for c in counted.columns if c not in ("text", "__counts")), "__counts.*")


def measures() -> list[Column]:
    """What the rules look at; the higher, the worse, whatever the length of the text."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return [F.col("n_symbols") / chars, F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), F.col("n_repeat_words") / words,
            F.col("n_capitals") / chars, F.col("n_exclamations") / words, F.col("word_chars") / words]


def risk_bound(rejected: int, n: int, error: float) -> float:
    """Exact (Clopper-Pearson) upper bound on the rate behind ``rejected`` out of ``n``, wrong with probability ``error``."""
    if rejected >= n:
        return 1.0

    def at_most(rate: float) -> float:
        return sum(math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                            + k * math.log(rate) + (n - k) * math.log1p(-rate)) for k in range(rejected + 1))

    low, high = rejected / n, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if at_most(middle) > error else (low, middle)
    return high


@dataclass(frozen=True)
class Cutoffs:
    """The strictest level that passed in one stratum, with its bound on false rejections."""

    stratum: str
    level: float
    values: tuple[float, ...]
    good_texts: int
    risk: float


def _exceeds(cutoffs: Column) -> Column:
    worse = F.lit(False)
    for i, measure in enumerate(measures()):
        worse = worse | (measure > cutoffs[i])
    return worse


def certify(good: DataFrame, max_risk: float = MAX_RISK, error: float = ERROR) -> list[Cutoffs]:
    """Cutoffs for each ``stratum`` of ``good``, the counts of texts labelled good.

    ``tuning`` tells the rows that set the levels from those that test them.
    The bound takes rows as independent, so copies of a text must not be among them.
    A stratum with too few texts to pass at any level gets no cutoffs.
    """
    quantiles = [F.percentile_approx(m, [1 - level for level in LEVELS], 10_000).alias(f"m{i}") for i, m in enumerate(measures())]
    tuned = {r["stratum"]: list(zip(*(r[f"m{i}"] for i in range(len(quantiles)))))
             for r in good.where("tuning").groupBy("stratum").agg(*quantiles).collect()}
    if not tuned:
        return []
    path = F.create_map(*[F.lit(x) if isinstance(x, str) else F.array(*[F.array(*map(F.lit, values)) for values in x])
                          for pair in tuned.items() for x in pair])[F.col("stratum")]
    tested = good.where(~F.col("tuning")).groupBy("stratum").agg(
        F.count("*").alias("n"), *(F.sum(_exceeds(path[i]).cast("int")).alias(f"r{i}") for i in range(len(LEVELS))))
    found = []
    for row in tested.collect():
        best = None
        for i, level in enumerate(LEVELS):
            if row["stratum"] not in tuned:
                break
            risk = risk_bound(row[f"r{i}"], row["n"], error / len(tuned))
            if risk > max_risk:
                break
            best = Cutoffs(row["stratum"], level, tuned[row["stratum"]][i], row["n"], risk)
        found += [best] if best else []
    return found


def rejected(cutoffs: list[Cutoffs]) -> Column:
    """Whether a text (by its ``stratum`` and counts) is above a cutoff; false where none passed."""
    if not cutoffs:
        return F.lit(False)
    values = F.create_map(*[x for c in cutoffs for x in (F.lit(c.stratum), F.array(*map(F.lit, c.values)))])
    return F.coalesce(_exceeds(values[F.col("stratum")]), F.lit(False))


def one_of_each(counted: DataFrame, content: str) -> DataFrame:
    """One row for each stratum and value of ``content``, with ``tuning`` set by that value.

    So all copies of a text are on one side, and count once.
    """
    return counted.dropDuplicates(["stratum", content]).withColumn("tuning", F.pmod(F.xxhash64(content), F.lit(3)) == 0)


def documents_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether it passes the basic and the certified rules, with languages as strata."""
    documents = load_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.coalesce("lang", F.lit("")).alias("stratum"), F.xxhash64("text").alias("text_hash"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = stored(with_counts(documents).withColumn("base_failed", failed), "text-counts")
    labels = load_table(spark, data_dir, "labels").where("quality = 1").select("doc_id").distinct()
    good = one_of_each(counted.where(~F.col("base_failed")).join(labels, "doc_id"), "text_hash")
    verdict = ~F.col("base_failed") & ~rejected(certify(good))
    return counted.select("doc_id", *COUNTS[:5], "base_failed", verdict.alias("kept"))
