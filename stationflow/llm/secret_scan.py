"""Finding credentials in texts, with a trigram index in front of the regular expressions.

From each rule's expression follows which trigrams any match must contain.
An inverted index lists the texts that hold each of these trigrams;
intersecting its posting lists leaves the texts worth searching, and the
expression itself decides on those.  A rule whose matches need no particular
trigram searches every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.session import stored
from stationflow.sources.tables import load_table

# A match needs one set of trigrams from each clause.
Query = list[frozenset[frozenset[str]]]
# Strings that a part of an expression may stand for are listed up to this many.
_MAX_STRINGS = 64
_TOGETHER = 256


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has ``min_chars`` characters or more are secrets."""

    kind: str
    pattern: str
    min_chars: int = 0
    group: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    # Whole runs of hex digits, of which only those of 16 or more count.
    Rule("hex", r"[0-9a-f]{16,}"),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    # Only at the start of a run of its characters: else each "eyJ" within a long run would read on to the end.
    Rule("jwt", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)


def _strings(op: str, value: object) -> set[str] | None:
    """All lower-case strings that one element of a parsed expression matches, or None if they are too many."""
    if op == "LITERAL":
        return {chr(value).lower()}
    if op == "IN" and all(str(o) == "LITERAL" for o, _ in value):
        return {chr(v).lower() for _, v in value}
    if op == "SUBPATTERN":
        return _sequence(value[3])
    if op == "BRANCH":
        parts = [_sequence(branch) for branch in value[1]]
        return None if None in parts else set().union(*parts)
    if op == "MAX_REPEAT" and value[1] == 1:
        inner = _sequence(value[2])
        return None if inner is None else inner | ({""} if value[0] == 0 else set())
    return None


def _sequence(elements: object) -> set[str] | None:
    found = {""}
    for op, value in elements:
        more = _strings(str(op), value)
        if more is None or len(found) * len(more) > _MAX_STRINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that every match of ``pattern`` has: one set from each clause.

    An empty query means that a match needs none.
    """
    clauses, run = [], {""}

    def close() -> None:
        if min(map(len, run)) >= 3:
            options = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in run}
            clauses.append(frozenset(o for o in options if not any(other < o for other in options)))

    for op, value in re._parser.parse(pattern):
        more = _strings(str(op), value)
        if more is None or len(run) * len(more) > _MAX_STRINGS:
            close()
            run = {""}
            if more is None:
                continue
        run = {a + b for a in run for b in more}
    close()
    return clauses


def postings(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: ``trigram`` and ``key`` of each text that holds it in any case.

    ``texts`` has ``key`` and ``text``; only the trigrams that some rule asks for are listed.
    """
    folded = texts.select("key", F.lower("text").alias("folded"))
    held = F.array_compact(F.array(*[F.when(F.contains("folded", F.lit(t)), F.lit(t)) for t in trigrams]))
    return folded.select("key", F.explode(held).alias("trigram"))


def candidates(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Intersect posting lists: ``key`` and the ``kinds`` of rules that may match there."""
    held = index.groupBy("key").agg(F.collect_set("trigram").alias("held"))

    def has(query: Query) -> Column:
        met = F.lit(True)
        for clause in query:
            some = F.lit(False)
            for trigrams in sorted(map(sorted, clause)):
                some = some | (F.size(F.array_intersect("held", F.array(*map(F.lit, trigrams)))) == len(trigrams))
            met = met & some
        return met

    kinds = F.array_compact(F.array(*[F.when(has(query), F.lit(kind)) for kind, query in queries.items()]))
    return held.select("key", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _spans(text: Column, rule: Rule, position: int) -> Column:
    """Array of (start, position, end, kind) of the rule's matches, leftmost first and without overlaps."""
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    parts = F.arrays_zip(
        F.transform(F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(whole)), F.length).alias("gap"),
        F.transform(whole, F.length).alias("long"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("value"))
    kind = "struct<start:int,position:int,end:int,kind:string>"

    def add(so_far: Column, part: Column) -> Column:
        start = so_far["end"] + part["gap"]
        end = start + part["long"]
        span = F.struct(start.alias("start"), F.lit(position).alias("position"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("end"), F.when(part["value"] >= rule.min_chars, F.concat(so_far["spans"], F.array(span)))
                        .otherwise(so_far["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("end"), F.array().cast(f"array<{kind}>").alias("spans"))

    def group(parts: Column) -> Column:
        """Spans of ``_TOGETHER`` matches at a time, as if each group began the text: growing one array for all would copy it for each."""
        starts = F.sequence(F.lit(0), F.greatest(F.size(parts) - 1, F.lit(0)), F.lit(_TOGETHER))
        return F.transform(starts, lambda i: F.aggregate(F.slice(parts, i + 1, F.lit(_TOGETHER)), nothing, add))

    def move(so_far: Column, found: Column) -> Column:
        moved = F.transform(found["spans"], lambda s: F.struct(
            (s["start"] + so_far["end"]).alias("start"), s["position"].alias("position"), (s["end"] + so_far["end"]).alias("end"), s["kind"].alias("kind")))
        return F.struct((so_far["end"] + found["end"]).alias("end"), F.concat(so_far["groups"], F.array(moved)).alias("groups"))

    none = F.struct(F.lit(0).alias("end"), F.array().cast(f"array<array<{kind}>>").alias("groups"))
    # As the only element of an array, the matches are searched for once.
    groups = F.transform(F.array(parts), group)[0]
    return F.flatten(F.aggregate(groups, none, move, lambda x: x["groups"]))


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``secrets``: an array of (start, position, end, kind) in the order of start, then rule.

    ``start`` and ``end`` (exclusive) count code points of ``text``; the
    matches of one rule never overlap.  A null or empty text has none.  Rows
    and other columns stay; a ``secrets`` column in the input is replaced.
    """
    documents = documents.drop("secrets")
    text = F.coalesce(F.col("text"), F.lit(""))
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    indexed = {kind: query for kind, query in queries.items() if query}
    trigrams = sorted({t for query in indexed.values() for clause in query for option in clause for t in option})
    # Equal texts share a key; if others ever do too, that only adds candidates.
    keyed = documents.withColumn("__key", F.xxhash64(text))
    if indexed:
        # Stored, so that the join can split the key of a text with very many copies over several tasks.
        found = stored(candidates(postings(keyed.select(F.col("__key").alias("key"), text.alias("text")), trigrams), indexed), "secret-candidates")
        keyed = keyed.join(found.select(F.col("key").alias("__key"), F.col("kinds").alias("__kinds")), "__key", "left")
    else:
        keyed = keyed.withColumn("__kinds", F.array().cast("array<string>"))
    none = F.array().cast("array<struct<start:int,position:int,end:int,kind:string>>")
    spans = []
    for position, rule in enumerate(rules):
        worth = F.array_contains("__kinds", rule.kind) if rule.kind in indexed else F.lit(True)
        spans.append(F.when(worth & F.rlike(text, F.lit(rule.pattern)), _spans(text, rule, position)).otherwise(none))
    return keyed.withColumn("secrets", F.array_sort(F.concat(*spans))).drop("__key", "__kinds")


def redact(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Put ``mark`` in place of every stretch of ``text`` that the spans in ``secrets`` cover."""
    text = F.col("text")

    def cut(so_far: Column, span: Column) -> Column:
        gap = F.substring(text, so_far["end"] + 1, span["start"] - so_far["end"])
        return F.struct(F.greatest(so_far["end"], span["end"]).alias("end"),
                        F.when(span["start"] >= so_far["end"], F.concat(so_far["text"], gap, F.lit(mark)))
                        .otherwise(so_far["text"]).alias("text"))

    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("text"))
    cleaned = F.aggregate("secrets", start, cut, lambda x: F.concat(x["text"], F.substring(text, x["end"] + 1, F.length(text))))
    return documents.withColumn("text", F.when(F.size("secrets") > 0, cleaned).otherwise(text))


def documents_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the three basic kinds and all spans as text."""
    found = find_secrets(load_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = [rule.kind for rule in BASE_RULES]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform("secrets", lambda s: s["kind"])
    return found.select(
        "doc_id",
        *((F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(listed(F.filter("secrets", lambda s: s["position"] < len(base))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))
