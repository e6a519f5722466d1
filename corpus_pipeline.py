"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and is written
before the next one reads them, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm import language, line_dedup, packing, secret_scan, simhash
from stationflow.session import stored
from stationflow.sources.tables import load_table

# A text is in none of the known languages if the likeliest clearly knows less than this share of its n-grams.
MIN_LANGUAGE_SCORE = 0.1
# Standard errors that a text may fall short of it: short texts can do so by chance.
CHANCE = 1.5
# What the operators read.
_READ = ("doc_id", "text", "lang")


def _with_text(changed: DataFrame, columns: list[str]) -> DataFrame:
    """The documents' own columns, with ``n_chars`` brought up to date with the text."""
    def column(name: str) -> Column:
        if name == "n_chars":
            return F.length("text").cast("long").alias(name)
        return F.col(name) if name in _READ else F.col("__others")[name].alias(name)

    return changed.select(*map(column, columns))


def _apart(docs: DataFrame) -> DataFrame:
    """The columns that operators read; the others in one, so that no result of an operator can replace them."""
    others = [c for c in docs.columns if c not in _READ]
    return docs.select(*(c for c in docs.columns if c in _READ), F.struct(*others, F.lit(True).alias("__row")).alias("__others"))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those in none of the languages that the corpus is labelled with.

    So documents whose text is null or empty go.  In a corpus without labels
    no language can be learned, and all documents with letters stay.
    """
    filters = language.learn_languages(docs)
    if not filters.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = language.predict_languages(_apart(docs), filters)
    error = F.sqrt(F.lit(MIN_LANGUAGE_SCORE * (1 - MIN_LANGUAGE_SCORE)) / F.length("text"))
    known = (F.col("lang_pred") != language.UNKNOWN) & (F.col("score") + CHANCE * error >= MIN_LANGUAGE_SCORE)
    return judged.where(known).select(*(F.col(c) if c in _READ else F.col("__others")[c].alias(c) for c in docs.columns))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that at least three documents hold, but in the last of them.

    No document goes; a null text becomes an empty one.
    """
    return _with_text(line_dedup.drop_repeated_lines(_apart(docs)), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest ``doc_id``.

    Rows are told apart by a stored number of their own, so different texts
    stay even if their ``doc_id`` is null or the same.  Of the texts without
    words, null ones included, one stays.
    """
    numbered = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    prints = stored(simhash.fingerprints(numbered.select(F.col("__row").alias("doc_id"), "text")), "document-fingerprints")
    groups = simhash.near_duplicate_groups(prints).select(F.col("doc_id").alias("__row"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row")
    first = groups.join(numbered.select("__row", "doc_id"), "__row").groupBy("component_id").agg(F.min(order).alias("first")).select("first.__row")
    return numbered.join(first, "__row", "left_semi").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of passwords, keys and tokens.

    No document goes, and a text without them, null or empty, stays as it is.
    """
    return _with_text(secret_scan.redact(secret_scan.find_secrets(_apart(docs))), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 1,024 tokens.

    Each document, a null or empty one too, ends with an end token, so all of them are in the result.
    """
    return packing.pack(packing.token_pieces(docs, packing.read_tokenizer()), order=("doc_id", "piece"))


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed training sequences of the whole ``documents`` table; an empty table gives none."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
