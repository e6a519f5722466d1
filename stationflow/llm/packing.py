"""Packing tokenized documents into as few fixed-length training sequences as possible.

Only how many pieces there are of each length matters, so the packing is
planned on at most ``capacity`` counts, whatever the size of the corpus.  The
plan comes from bin completion: take the longest remaining piece, list the
fillings of the room beside it that no other filling dominates, least waste
first, and use each as often as the counts allow.  Branches that waste more
than the best packing so far can spare are pruned; the first such packing is
best-fit decreasing.  Tasks then look up each piece's place in the plan.
"""

from __future__ import annotations

import functools
import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators.numbering import with_row_numbers
from stationflow.llm.pretokens import TextEncoder
from stationflow.session import stored
from stationflow.sources.tables import load_table

TOKENIZER_FILE = "byte_bpe_50k.json"
CAPACITY = 1024
END_ID = 2
# Fillings tried beside one longest piece in the first search, which thereby gets to differ in early bins too.
BRANCHES = 4
# Fillings tried in all before the best packing so far is taken, and sets looked at to find them.
MAX_STEPS = 20_000
MAX_LOOKED_AT = 200_000

# Lengths in one bin, longest first, and the number of bins filled so.
Run = tuple[tuple[int, ...], int]


def best_fit(counts: dict[int, int], capacity: int) -> list[Run]:
    """Best-fit decreasing on counts: each piece goes to the fullest bin with room for it."""
    open_bins: dict[int, list[Run]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        for room in sorted(r for r in open_bins if r >= length):
            each = room // length
            waiting = open_bins.pop(room)
            while waiting and left:
                lengths, bins = waiting.pop()
                full = min(bins, left // each)
                if full:
                    open_bins.setdefault(room - each * length, []).append((lengths + (length,) * each, full))
                    left -= full * each
                    bins -= full
                if bins and left:
                    open_bins.setdefault(room - left * length, []).append((lengths + (length,) * left, 1))
                    left, bins = 0, bins - 1
                if bins:
                    waiting.append((lengths, bins))
            if waiting:
                open_bins.setdefault(room, []).extend(waiting)
        each = capacity // length
        if left // each:
            open_bins.setdefault(capacity - each * length, []).append(((length,) * each, left // each))
        if left % each:
            open_bins.setdefault(capacity - (left % each) * length, []).append(((length,) * (left % each), 1))
    return [run for runs in open_bins.values() for run in runs]


def _dominated(lengths: tuple[int, ...], beside: int, spare: int) -> bool:
    """Whether one more piece could join the set or replace some of its pieces.

    ``beside`` has a bit for the length of every piece that is not in the set.
    The newcomer must fit within the ``spare`` room and be no shorter than
    what it replaces.  Trying the set that results is never worse.
    """
    sums, several = 1, 0  # bit s: some pieces, or at least two, add up to s
    for length in lengths:
        several |= several << length | (sums & ~1) << length
        sums |= sums << length
    if several & beside:
        return True
    # Sums raised by 1 to ``spare``.
    raised, reach = sums << 1, 1
    while reach < spare:
        by = min(reach, spare - reach)
        raised |= raised << by
        reach += by
    return spare > 0 and raised & beside != 0


@dataclass
class Effort:
    """Sets of pieces that a search may still look at."""

    left: int


def fillings(counts: dict[int, int], room: int, effort: Effort | None = None) -> Iterator[tuple[int, ...]]:
    """Undominated sets of remaining pieces for ``room``, least waste first.

    Among sets of one sum, the one with the longest pieces comes first: it
    leaves the short pieces, which fit anywhere, for later bins.  The list
    ends early once ``effort`` is used up.
    """
    counts = {length: n for length, n in counts.items() if n and length <= room}
    effort = effort or Effort(1 << 62)
    lengths = sorted(counts)
    mask = (1 << room + 1) - 1
    # sums[i]: bit s is set if some of the i shortest lengths' pieces add up to s.
    sums = [1]
    for length in lengths:
        reached = sums[-1]
        for _ in range(min(counts[length], room // length)):
            more = (reached | reached << length) & mask
            if more == reached:
                break
            reached = more
        sums.append(reached)
    all_lengths = sum(1 << length for length in lengths)

    def chosen(total: int, upto: int) -> Iterator[tuple[int, ...]]:
        if total == 0:
            yield ()
            return
        for i in range(upto, 0, -1):
            if not sums[i] >> total & 1:
                return
            length = lengths[i - 1]
            for n in range(min(counts[length], total // length), 0, -1):
                if sums[i - 1] >> (total - n * length) & 1:
                    for rest in chosen(total - n * length, i - 1):
                        yield (length,) * n + rest

    for total in range(room, -1, -1):
        if sums[-1] >> total & 1:
            for found in chosen(total, len(lengths)):
                effort.left -= 1
                if effort.left < 0:
                    return
                used_up = sum(1 << length for length in set(found) if found.count(length) == counts[length])
                if not _dominated(found, all_lengths & ~used_up, room - total):
                    yield found


@dataclass
class _Step:
    options: Iterator[tuple[int, ...]]
    longest: int
    tried: int = 0
    run: Run | None = None


def plan_bins(counts: dict[int, int], capacity: int = CAPACITY,
              branches: int = BRANCHES, max_steps: int = MAX_STEPS) -> list[Run]:
    """Fillings and their numbers that hold exactly ``counts`` pieces of each length.

    A first search tries ``branches`` fillings beside each longest piece, a
    second one all of them, each in many bins and in few.  They end when they
    reach the lower bound (all tokens over ``capacity``, rounded up), when no
    smaller packing is left to try, or after ``max_steps`` steps and
    ``MAX_LOOKED_AT`` sets of pieces.  The result
    is the best packing found, never one worse than best-fit decreasing.
    """
    left = {length: n for length, n in counts.items() if n}
    total = sum(length * n for length, n in left.items())
    best = best_fit(left, capacity)
    fewest = sum(n for _, n in best)
    bound = -(-total // capacity)
    steps: list[_Step] = []
    waste = steps_taken = 0
    effort = Effort(MAX_LOOKED_AT)

    def step() -> _Step:
        longest = max(left)
        beside = {k: n - (k == longest) for k, n in left.items()}
        return _Step(fillings(beside, capacity - longest, effort), longest)

    complete = False
    while fewest > bound and steps_taken < max_steps and effort.left >= 0:
        if not steps:
            steps.append(step())
        steps_taken += 1
        top, filling, most = steps[-1], None, total
        if top.run:  # take back what was tried before
            lengths, bins = top.run
            for length in lengths:
                left[length] = left.get(length, 0) + bins
            waste -= (capacity - sum(lengths)) * bins
            top.run = None
            if complete and bins > 1:
                filling, most = lengths[1:], bins // 2
        if filling is None:
            filling = next(top.options, None) if complete or top.tried < branches else None
            top.tried += 1
        if filling is None:
            steps.pop()
            if not steps:
                if complete:
                    break
                complete = True
            continue
        lengths = (top.longest, *filling)
        spare = (fewest - 1) * capacity - total - waste
        each = capacity - sum(lengths)
        if each > spare:
            top.options, top.tried = iter(()), branches  # later fillings waste no less
            continue
        bins = min(most, *(left[length] // lengths.count(length) for length in set(lengths)))
        if each:
            bins = min(bins, spare // each)
        for length in lengths:
            left[length] -= bins
            if not left[length]:
                del left[length]
        waste += each * bins
        top.run = (lengths, bins)
        if left:
            steps.append(step())
        else:
            best = [s.run for s in steps if s.run]
            fewest = sum(n for _, n in best)
    return best


@dataclass
class _Places:
    """For one length: where the pieces of each run of equal bins begin, in rank order."""

    first_rank: list[int] = field(default_factory=list)
    per_bin: list[int] = field(default_factory=list)
    first_bin: list[int] = field(default_factory=list)
    offset: list[int] = field(default_factory=list)
    used: int = 0


def _places(runs: list[Run]) -> dict[int, _Places]:
    places: dict[int, _Places] = {}
    first_bin = 0
    for lengths, bins in runs:
        offset = 0
        for length in sorted(set(lengths), reverse=True):
            at, n = places.setdefault(length, _Places()), lengths.count(length)
            at.first_rank.append(at.used)
            at.per_bin.append(n)
            at.first_bin.append(first_bin)
            at.offset.append(offset)
            at.used += n * bins
            offset += n * length
        first_bin += bins
    return places


def pack(pieces: DataFrame, length: str = "length", order: tuple[str, ...] = (), capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` there (both long).

    ``length`` holds 1 to ``capacity`` tokens in every row.  Sequences are
    filled from offset 0 without gaps.  ``order`` settles which of several
    pieces of one length goes where.  All other columns are kept; columns
    named like the two results are replaced.  An empty table stays empty.
    """
    # Stored first: dealing into ranges reads its input twice, and tokenizing is the costly part.
    pieces = stored(pieces.drop("sequence_id", "offset"), "pieces")
    numbered = with_row_numbers(pieces, [length, *order], out="__number")
    counts = {r["length"]: r["n"] for r in numbered.groupBy(F.col(length).alias("length")).agg(F.count("*").alias("n")).collect()}
    wrong = [n for n in counts if n is None or not 1 <= n <= capacity]
    if wrong:
        raise ValueError(f"piece lengths outside 1 to {capacity}: {wrong[:5]}")
    first_number = dict(zip(sorted(counts), np.cumsum([0, *(counts[n] for n in sorted(counts))]).tolist()))
    places = pieces.sparkSession.sparkContext.broadcast(_places(plan_bins(counts, capacity)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"sequence_id": np.zeros(len(lengths), np.int64), "offset": np.zeros(len(lengths), np.int64)})
        for size, group in numbers.groupby(lengths.to_numpy()):
            at, rank = places.value[size], group.to_numpy() - first_number[size]
            run = np.searchsorted(at.first_rank, rank, side="right") - 1
            inside = rank - np.take(at.first_rank, run)
            per_bin = np.take(at.per_bin, run)
            out.loc[group.index, "sequence_id"] = np.take(at.first_bin, run) + inside // per_bin
            out.loc[group.index, "offset"] = np.take(at.offset, run) + inside % per_bin * size
        return out

    placed = numbered.withColumn("__place", place(length, "__number"))
    return placed.select(*(c for c in numbered.columns if c != "__number"), "__place.sequence_id", "__place.offset")


def _byte_letters() -> dict[int, int]:
    """The character that byte-level vocabularies write for each byte: itself if printable, else one from 256 up."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


@functools.lru_cache(maxsize=1)
def _tokenizer(definition: str) -> TextEncoder:
    from tokenizers import Tokenizer

    model, letters = Tokenizer.from_str(definition).model, _byte_letters()
    return TextEncoder(lambda word: array("I", [t.id for t in model.tokenize(word.encode().decode("latin-1").translate(letters))]).tobytes())


def token_pieces(documents: DataFrame, definition: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenize whole texts and cut those too long for one sequence.

    ``documents`` has ``doc_id`` and ``text`` (null: empty); ``definition`` is
    the content of a byte-level BPE tokenizer's file.  Each document ends in ``end_id``.  One longer
    than ``capacity`` becomes pieces of that length, of which the first may be
    shorter.  Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``
    (little-endian unsigned 32-bit ids); strings that look like special
    tokens are ordinary text.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)
    doc_id = documents.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, end = _tokenizer(shared.value), array("I", [end_id]).tobytes()
        for batch in batches:
            for first in range(0, batch.num_rows, 1_000):
                rows = batch.slice(first, 1_000)
                source, piece, start, ids = [], [], [], []
                for i, text in enumerate(rows.column("text").to_pylist()):
                    tokens = (texts.encode(text) if text else b"") + end
                    n = len(tokens) // 4
                    starts = [0, *range(n % capacity or capacity, n, capacity)]
                    source += [i] * len(starts)
                    piece += range(len(starts))
                    start += starts
                    ids += [tokens[4 * a:4 * b] for a, b in zip(starts, [*starts[1:], n])]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(source, pa.int32())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids"])

    return documents.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {doc_id}, piece int, start long, length long, ids binary")


def read_tokenizer(tokenizer_dir: str | None = None) -> str:
    """Content of the tokenizer file in ``tokenizer_dir`` (default: environment variable TOKENIZER_DIR)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 1,024 tokens.

    A checksum stands for each piece's ids, so that packing moves a few
    numbers for each piece rather than its tokens.
    """
    pieces = token_pieces(load_table(spark, data_dir, "documents"), read_tokenizer())
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(digests, order=("doc_id", "piece")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
