"""Hard negatives for contrastive training: similar vectors of another label, but not too similar.

Scores are inner products in whole numbers.  To score few pairs, every vector
is rotated at random and stored as a few one-bit codes: the signs of its
components, then those of what steps of half the size leave over.  Stored with
them are their alignment with the vector (the factor by which they fit it best)
and the length of the rest.  Counting the bits in which two codes differ estimates a
score, and by Cauchy-Schwarz the rests limit how far off that is (compare Gao
and Long, "RaBitQ", 2024).  Only pairs whose interval may reach the best found
so far are scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.session import stored

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
# Percent of the positive's score that a negative must have at least and at most.
BAND = (30, 90)
SEED = 1
# Codes for each stored vector, and for each anchor.
CODES = 5
ANCHOR_CODES = 6
# Anchors that one job compares with all rows, and pairs that a task looks at together.
_ANCHORS = 4096
_PAIRS = 1 << 18
_SCORED = 1 << 15
_LONG_MAX = 2**63 - 1
_FOUND = "anchor long, anchor_id long, positive long, positive_id long, positive_score long, row long, vec_id long, score long"


def whole_vectors(column: pa.Array, scale: float) -> np.ndarray:
    """Rows of whole numbers ``floor(scale * x)``, as doubles, from a column of equally long lists."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * scale).reshape(len(column), -1)


def rotation(length: int, seed: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(length, length)))[0]


def _code_type(length: int, codes: int) -> np.dtype:
    return np.dtype([("signs", np.uint64, (codes, -(-length // 64))), ("aligned", np.float64), ("norm", np.float64), ("rest", np.float64)])


def encode(vectors: np.ndarray, turn: np.ndarray, codes: int) -> np.ndarray:
    """One-bit codes of each vector, their alignment with it, its norm and the norm of what they leave over."""
    n, length = vectors.shape
    coded = np.zeros(n, _code_type(length, codes))
    turned = vectors @ turn
    coded["norm"] = np.linalg.norm(turned, axis=1)
    # After a rotation, nearly all components are within three standard deviations.
    unit = np.where(coded["norm"] > 0, coded["norm"], 1) / np.sqrt(length) * 3 / 2**codes
    sums = np.zeros_like(turned)
    for i in range(codes):
        positive = turned >= sums * unit[:, None]
        packed = np.zeros((n, coded["signs"].shape[2] * 8), np.uint8)
        bits = np.packbits(positive, axis=1)
        packed[:, :bits.shape[1]] = bits
        coded["signs"][:, i] = packed.view(np.uint64)
        sums += np.where(positive, 1, -1) * 2 ** (codes - 1 - i)
    coded["aligned"] = (turned * sums).sum(1) / (sums**2).sum(1)
    coded["rest"] = np.linalg.norm(turned - coded["aligned"][:, None] * sums, axis=1)
    return coded


def score_interval(a: np.ndarray, b: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Limits between which the inner product of each ``a`` (rows) with each ``b`` (columns) must lie."""
    (_, many, words), (_, more, _) = a["signs"].shape, b["signs"].shape
    apart = np.zeros((len(a), len(b)), np.int32)
    for i, j, w in np.ndindex(many, more, words):
        differing = np.bitwise_count(a["signs"][:, i, w, None] ^ b["signs"][:, j, w])
        apart += np.multiply(differing, 2 ** (many + more - 2 - i - j), dtype=np.int32)
    estimate = ((2**many - 1) * (2**more - 1) * length - 2.0 * apart) * np.outer(a["aligned"], b["aligned"])
    # <a, b> = <code a, code b> + <rest a, b> + <code a, rest b>; the last term allows for rounding.
    off = np.outer(a["rest"], b["norm"]) + np.outer(a["norm"], b["rest"] + 1e-9 * b["norm"])
    return estimate - off, estimate + off


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of ``a`` with those of ``b``; beyond 64 bits they are held at the limits."""
    found = [np.zeros(0, np.int64)]
    for start in range(0, len(a), _SCORED):
        x, y = a[start:start + _SCORED], b[start:start + _SCORED]
        if np.abs(x).max() * np.abs(y).max() * x.shape[1] < 2.0**62:
            found.append(np.einsum("ij,ij->i", x.astype(np.int64), y.astype(np.int64)))
        else:
            exact = (sum(int(p) * int(q) for p, q in zip(u, v)) for u, v in zip(x, y))
            found.append(np.array([max(-_LONG_MAX, min(_LONG_MAX, s)) for s in exact], np.int64))
    return np.concatenate(found)


class Best:
    """The ``k`` best rows of each group so far: highest score first, ties by smaller id."""

    def __init__(self, groups: int, k: int) -> None:
        self.k = k
        # Columns: group, score, id, row.
        self.held = np.zeros((4, 0), np.int64)
        # A row with a lower score than this is not among the best of its group.
        self.worst = np.full(groups, -_LONG_MAX)

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        better = score >= self.worst[group]
        if not better.any():
            return
        both = np.concatenate([self.held, np.stack([group, score, ids, rows])[:, better]], 1)
        both = both[:, np.lexsort((both[3], both[2], -both[1], both[0]))]
        starts = np.flatnonzero(np.diff(both[0], prepend=-1))
        rank = np.arange(both.shape[1]) - np.repeat(starts, np.diff(starts, append=both.shape[1]))
        last = both[:, rank == self.k - 1]
        self.worst[last[0]] = last[1]
        self.held = both[:, rank < self.k]


class _Anchors:
    """A block of anchors that tasks compare with their rows."""

    def __init__(self, block: pa.Table, turn: np.ndarray, scale: float) -> None:
        self.row, self.vec_id, self.label = (block.column(c).to_numpy() for c in ("row", "vec_id", "label"))
        self.scale = scale
        self.vectors = whole_vectors(block.column("vector").combine_chunks(), scale)
        self.length = self.vectors.shape[1]
        self.codes = encode(self.vectors, turn, ANCHOR_CODES)

    def compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """For parts of the rows: their columns, vectors and the interval of each anchor's score with each of them."""
        step = max(1, _PAIRS // len(self.row))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                codes = np.frombuffer(b"".join(part.column("code").to_pylist()), _code_type(self.length, CODES))
                row, vec_id, label = (part.column(c).to_numpy() for c in ("row", "vec_id", "label"))
                yield row, vec_id, label, whole_vectors(part.column("vector"), self.scale), *score_interval(self.codes, codes, self.length)

    def positives(self, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """The task that finds the best rows of each anchor's own label."""
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = Best(len(self.row), k)
            for row, vec_id, label, vectors, _, high in self.compare(batches):
                a, r = np.nonzero((self.label[:, None] == label) & (self.row[:, None] != row) & (high >= best.worst[:, None]))
                best.add(a, scores(self.vectors[a], vectors[r]), vec_id[r], row[r])
            a, score, vec_id, row = best.held
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (self.row[a], row, vec_id, score)], names=["anchor", "row", "vec_id", "score"])

        return search

    def negatives(self, positives: pa.Table, k: int, band: tuple[int, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """The task that finds, for each positive of each anchor, the best rows of other labels within the band."""
        order = np.argsort(self.row)
        anchor = order[np.searchsorted(self.row, positives.column("anchor").to_numpy(), sorter=order)]
        place = positives.column("rank").to_numpy() - 1
        positive, positive_id, positive_score = (positives.column(c).to_numpy() for c in ("row", "vec_id", "score"))
        places = int(place.max(initial=-1)) + 1
        group = np.full((len(self.row), places), -1)
        group[anchor, place] = np.arange(len(anchor))
        least = np.array([-(-band[0] * int(s) // 100) for s in positive_score], np.int64)
        most = np.array([band[1] * int(s) // 100 for s in positive_score], np.int64)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = Best(len(anchor), k)
            for row, vec_id, label, vectors, low, high in self.compare(batches):
                wanted = np.zeros(low.shape, bool)
                for p in range(places):
                    a = np.flatnonzero(group[:, p] >= 0)
                    g = group[a, p]
                    wanted[a] |= (high[a] >= np.maximum(least[g], best.worst[g])[:, None]) & (low[a] <= most[g][:, None])
                a, r = np.nonzero(wanted & (self.label[:, None] != label))
                score = scores(self.vectors[a], vectors[r])
                i, p = np.nonzero((group[a] >= 0) & (score[:, None] >= least[group[a]]) & (score[:, None] <= most[group[a]]))
                best.add(group[a[i], p], score[i], vec_id[r[i]], row[r[i]])
            g, score, vec_id, row = best.held
            columns = (self.row[anchor[g]], self.vec_id[anchor[g]], positive[g], positive_id[g], positive_score[g], row, vec_id, score)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[c.split()[0] for c in _FOUND.split(", ")])

        return search


def _ranked(found: DataFrame, group: list[str], k: int) -> DataFrame:
    best = Window.partitionBy(*group).orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(embeddings: DataFrame, anchors: Column, vector: str = "embedding", positives: int = POSITIVES,
                   negatives: int = NEGATIVES, band: tuple[int, int] = BAND, scale: float = SCALE, seed: int = SEED) -> DataFrame:
    """The best negatives for each anchor and each of its best positives.

    ``embeddings`` has ``vec_id``, a whole-number ``label`` and ``vector``;
    other columns are left out.  Rows that lack one of the three, or with an
    empty vector or a null or non-finite component, take no part.  ``anchors``
    tells which rows are anchors.  Each component becomes ``floor(scale * x)``.
    An anchor's positives are the rows of its label with the highest scores;
    the negatives of a positive are the rows of other labels with the highest
    scores among those within ``band``, in percent of the positive's score.
    Ties go to the smaller ``vec_id``.  Vectors of different lengths are not
    compared.  Rows with one ``vec_id`` are vectors of their own.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    spark = embeddings.sparkSession
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size(vector) > 0) & finite).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.col(vector).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("is_anchor"))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes: list[bytes] = [b""] * batch.num_rows
            lengths = pa.compute.list_value_length(batch.column("vector")).to_numpy()
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                coded = encode(whole_vectors(batch.column("vector").take(pa.array(rows)), scale), rotation(int(length), seed), CODES)
                for row, c in zip(rows, coded):
                    codes[row] = c.tobytes()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.binary())], names=[*batch.schema.names, "code"])

    coded = stored(usable.mapInArrow(code, usable.withColumn("code", F.lit(None).cast("binary")).schema), "coded-vectors")
    found = spark.createDataFrame([], _FOUND)
    for r in coded.where("is_anchor").groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n")).orderBy("length").collect():
        rows = coded.where(F.size("vector") == r["length"])
        jobs = -(-r["n"] // _ANCHORS)
        for job in range(jobs):
            block = rows.where(F.col("is_anchor") & (F.pmod(F.xxhash64("row"), F.lit(jobs)) == job)).drop("code").toArrow()
            if not block.num_rows:
                continue
            chosen = _Anchors(block, rotation(r["length"], seed), scale)
            near = _ranked(rows.mapInArrow(chosen.positives(positives), "anchor long, row long, vec_id long, score long"), ["anchor"], positives).toArrow()
            if near.num_rows:
                found = found.unionByName(stored(rows.mapInArrow(chosen.negatives(near, negatives, band), _FOUND), "hard-negatives"))
    return _ranked(found, ["anchor", "positive"], negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
