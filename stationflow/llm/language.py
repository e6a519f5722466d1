"""Language identification with bit-sliced Bloom filters of n-grams.

One table serves all languages: each slot holds a bit mask with one bit for each
language.  An n-gram's slots, combined by AND, give in one look-up every
language that knows the n-gram.  Counting these answers over a text gives the
share of its n-grams that each language knows; a filter also says yes to some
n-grams it never saw, at a rate that follows from how full it is, and the
shares are corrected for that.  The language with the largest share wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.sources.tables import load_table

UNKNOWN = "und"
# Training documents for each language, about: the filters need no more.
SAMPLE = 1_500
# An n-gram belongs to a language if at least this share of its training documents has it.
MIN_SHARE = 0.02
SLOT_BITS = 20
HASHES = 3
_GRAM_BYTES = 4
_BLOCK = 1 << 20
_LETTER = re.compile(r"[^\W\d_]")
# Lower-case letters and the bytes of characters outside ASCII stay, all else separates words.
_WORDS = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def grams(text: str) -> Iterator[np.ndarray]:
    """The text's n-grams as numbers, block by block: four bytes of lower-case words, at most one of them outside a word's end."""
    data = b" " + text.lower().encode("utf-8", "replace").translate(_WORDS) + b"  "
    for start in range(0, len(data) - _GRAM_BYTES + 1, _BLOCK):
        part = np.frombuffer(data, np.uint8, min(_BLOCK + _GRAM_BYTES - 1, len(data) - start), start)
        wide = part.astype(np.uint32)
        n = len(part) - _GRAM_BYTES + 1
        gram = wide[:n] | wide[1:n + 1] << 8 | wide[2:n + 2] << 16 | wide[3:n + 3] << 24
        yield gram[(part[1:n + 1] != 32) & (part[2:n + 2] != 32)]


def _slots(gram: np.ndarray) -> Iterator[np.ndarray]:
    mixed = gram.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for i in range(HASHES):
        yield (mixed >> np.uint64(64 - SLOT_BITS - 20 * (HASHES - 1 - i))) & np.uint64((1 << SLOT_BITS) - 1)


def distinct_grams(text: str) -> np.ndarray:
    """Each n-gram of the text once; none for a text without letters."""
    return np.unique(np.concatenate([np.zeros(0, np.uint32), *grams(text)]))


@dataclass
class LanguageFilters:
    """Bloom filters of any number of languages, the most frequent language first.

    ``table`` has a column for every slot, and as many rows as it takes to
    give each language a bit.
    """

    languages: list[str]
    table: np.ndarray
    false_yes: np.ndarray

    @classmethod
    def build(cls, known: dict[str, np.ndarray]) -> LanguageFilters:
        """Filters for languages with their n-grams."""
        kind = np.dtype(np.uint8 if len(known) <= 8 else np.uint64)
        bits = kind.itemsize * 8
        table = np.zeros((-(-len(known) // bits), 1 << SLOT_BITS), kind)
        full = []
        for number, gram in enumerate(known.values()):
            row, bit = table[number // bits], kind.type(1 << number % bits)
            for slots in _slots(gram):
                row[slots] |= bit
            full.append(np.count_nonzero(row & bit) / len(row))
        return cls(list(known), table, np.array(full) ** HASHES)

    def shares(self, text: str) -> np.ndarray:
        """Share of the text's n-grams that each language knows, corrected for false answers."""
        yes, total = np.zeros(len(self.languages)), 0
        bits = self.table.dtype.itemsize * 8
        for gram in grams(text):
            total += len(gram)
            slots = list(_slots(gram))
            for first, row in zip(range(0, len(yes), bits), self.table):
                found = np.bitwise_and.reduce([row[s] for s in slots])
                here = range(min(bits, len(yes) - first))
                if bits == 8:
                    by_mask = np.bincount(found, minlength=256)
                    yes[first:first + bits] += [by_mask[_MASKS >> bit & 1 == 1].sum() for bit in here]
                else:
                    yes[first:first + bits] += [np.count_nonzero(found & np.uint64(1 << bit)) for bit in here]
        if not total:
            return np.zeros(len(yes))
        return np.clip((yes / total - self.false_yes) / (1 - self.false_yes), 0, 1)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its share; the most frequent language, with 0, for letters that no language knows."""
        if not text or not self.languages or not _LETTER.search(text):
            return UNKNOWN, 0.0
        shares = self.shares(text)
        best = int(np.argmax(shares))
        return self.languages[best], float(shares[best])


_MASKS = np.arange(256)


def sampling_chance(rows: DataFrame, content: str) -> Column:
    """A number from 0 to 1 for each row, from a hash of ``content`` and ``doc_id``.

    Copies get numbers of their own, so a sample thins them like other rows.
    Where there is no ``doc_id``, the row's place in the table stands for it.
    """
    place = F.monotonically_increasing_id()
    name = F.coalesce(F.col("doc_id").cast("string"), place.cast("string")) if "doc_id" in rows.columns else place
    return F.pmod(F.xxhash64(content, name), F.lit(1 << 30)) / F.lit(float(1 << 30))


def learn_languages(examples: DataFrame, sample: int = SAMPLE, min_share: float = MIN_SHARE) -> LanguageFilters:
    """Fit filters on ``text`` and ``lang`` of about ``sample`` rows for each language.

    Rows without text or language teach nothing, and a language known only
    from texts without letters is never predicted by its n-grams.  The sample goes by a hash
    of text and ``doc_id``, so for rows with both it does not depend on how
    the table is stored.
    """
    examples = examples.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["n"] for r in examples.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").collect()}
    if not sizes:
        return LanguageFilters.build({})
    rate = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pd.DataFrame({"text": batch.column("text").to_pylist(), "lang": batch.column("lang").to_pylist()})
            for lang, texts in rows.groupby("lang")["text"]:
                gram, n = np.unique(np.concatenate([distinct_grams(t) for t in texts]), return_counts=True)
                # Row with a null n-gram: the number of documents.
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * (len(gram) + 1)), pa.array([*gram.tolist(), None], pa.int64()), pa.array([*n.tolist(), len(texts)], pa.int64())],
                    names=["lang", "gram", "n"])

    counted = (examples.where(sampling_chance(examples, "text") < rate[F.col("lang")]).select("text", "lang").mapInArrow(count, "lang string, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    # Each document has a bounded share of frequent n-grams, so few pass whatever the corpus.
    documents = F.broadcast(counted.where(F.col("gram").isNull()).select("lang", F.col("n").alias("documents")))
    frequent = counted.join(documents, "lang").where(F.col("gram").isNotNull() & (F.col("n") >= F.greatest(F.lit(2), F.col("documents") * min_share)))
    found = frequent.select("lang", "gram").toPandas()
    known = {lang: group.to_numpy().astype(np.uint32) for lang, group in found.groupby("lang")["gram"]}
    return LanguageFilters.build({lang: known.get(lang, np.zeros(0, np.uint32)) for lang in sizes})


def predict_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) for each row's whole ``text``.

    ``lang_pred`` is ``und`` for a text that is null or has no letter.
    Input columns with these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(filters)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    found = documents.drop("lang_pred", "score").withColumn("__found", predict("text"))
    return found.select(*(c for c in found.columns if c != "__found"), "__found.lang_pred", "__found.score")


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the part of the corpus that is kept from learning."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(parts)) == part, F.lit(False))


def documents_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    documents = load_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    out = held_out(F.col("doc_id"), 5, 0)
    filters = learn_languages(documents.where(~out))
    return predict_languages(documents.select("doc_id", "text", out.alias("held_out")), filters).select(
        "doc_id", "held_out", "lang_pred", "score")
