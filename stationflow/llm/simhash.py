"""Near-duplicate texts by SimHash and the general pigeonhole principle.

Texts whose 64-bit fingerprints differ in at most ``max_bits`` bits are
linked.  To find the links without comparing all pairs, the bits are cut into
m groups with a threshold each, the thresholds adding up to max_bits - m + 1.
Two fingerprints that differed by more than the threshold in every group would
differ in more than max_bits bits, so every link shows in some group.

* Correlated bits go into one group, which leaves the groups as independent
  of each other as they can be.
* Dynamic programming picks the number of groups and their thresholds with
  the least work, counting the entries to look up and the candidates expected.
  The expectation comes from comparing every fingerprint with its neighbours
  in the (hashed, hence random) order of the table.
* A group with threshold t is probed by leaving out every choice of t of its
  bits: fingerprints that agree in what remains are verified in full.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.operators.graph import connected_components
from stationflow.session import stored
from stationflow.sources.tables import load_table

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Fingerprints sharing a probe are compared at once up to this many; more are told apart by further bits first.
CROWD = 4096
_SMALL = 32
_SHINGLES_AT_ONCE = 1 << 16
_NEIGHBOURS = 512

Masks = list[int]


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: each bit is set if it is set in over half of the shingles' hashes.

    A-Z are lower-cased and words end at ASCII white space.  Repeated shingles
    count each time; a text with fewer words is one shingle, one without any has 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if n > 1 or len(words) == shingle_words else iter([b" ".join(words)])
    set_in = np.zeros(BITS, np.int64)
    while True:
        some = itertools.islice(shingles, _SHINGLES_AT_ONCE)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, some, itertools.repeat(HASH_SEED)), np.uint64)
        if not len(hashes):
            break
        set_in += _bits(hashes).sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_in > n, bitorder="little").view(np.int64)[0])


def _bits(values: np.ndarray) -> np.ndarray:
    """One row of 64 bits, lowest first, for each value."""
    return np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every row; a null text counts as empty."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t or b"", shingle_words) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], names=["doc_id", "fingerprint"])

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        compute, f"doc_id {doc_id}, fingerprint long")


def _summed(prints: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """``measure`` (fingerprints to a vector of fixed length) added up over the whole table."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(batch.column(0).to_numpy().view(np.uint64)) for batch in batches)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.float64)], pa.list_(pa.float64()))], names=["sums"])

    rows = (prints.select("fingerprint").mapInArrow(each, "sums array<double>").select(F.posexplode("sums").alias("i", "x"))
            .groupBy("i").agg(F.sum("x").alias("x")).collect())
    return np.array([r["x"] for r in sorted(rows)])


def group_bits(correlation: np.ndarray, groups: int) -> Masks:
    """Cut the bits into groups of even size with correlated bits together, as bit masks."""
    left, masks = set(range(BITS)), []
    for g in range(groups):
        size = BITS // groups + (g < BITS % groups)
        rest = sorted(left)
        chosen = [rest[int(np.argmax(correlation[np.ix_(rest, rest)].sum(1)))]]
        while len(chosen) < size:
            rest = sorted(left - set(chosen))
            chosen.append(rest[int(np.argmax(correlation[np.ix_(rest, chosen)].sum(1)))])
        left -= set(chosen)
        masks.append(sum(1 << b for b in chosen))
    return masks


def thresholds(costs: Sequence[Sequence[float]], total: int) -> tuple[float, list[int]]:
    """Cheapest thresholds (-1: no probe) that add up to ``total``; ``costs[group][t]`` is for threshold t."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in costs:
        following: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t in range(-1, len(group)):
                option = (cost + (group[t] if t >= 0 else 0.0), [*chosen, t])
                if spent + t not in following or option < following[spent + t]:
                    following[spent + t] = option
        best = following
    return best[total]


def probe_masks(prints: DataFrame, max_bits: int = MAX_BITS) -> Masks:
    """Bits to compare in each probe, chosen from statistics over all of ``prints``."""
    together = _summed(prints, lambda p: (lambda b: b.T @ b)(_bits(p).astype(np.float64)).ravel())
    n = prints.count()
    if n < 2:
        return []
    together = together.reshape(BITS, BITS) / n
    mean = np.diag(together)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    correlation = np.abs((together - np.outer(mean, mean)) / np.outer(spread, spread))
    cuts = {m: group_bits(correlation, m) for m in range(1, max_bits + 2)}
    masks = [mask for cut in cuts.values() for mask in cut]

    def near(p: np.ndarray) -> np.ndarray:
        counts = np.zeros((len(masks), max_bits + 1))
        compared = 0
        for start in range(0, len(p), _NEIGHBOURS):
            some = p[start:start + _NEIGHBOURS]
            a, b = np.triu_indices(len(some), 1)
            differ, compared = some[a] ^ some[b], compared + len(a)
            for i, mask in enumerate(masks):
                counts[i] += np.bincount(np.bitwise_count(differ & np.uint64(mask)), minlength=BITS)[:max_bits + 1]
        return np.append(counts.cumsum(1).ravel(), compared)

    *counts, compared = _summed(prints, near)
    pairs = dict(zip(masks, np.reshape(counts, (-1, max_bits + 1)) / max(compared, 1) * n * (n - 1) / 2))
    plans = []
    for m, cut in cuts.items():
        costs = [[n * math.comb(mask.bit_count(), t) + pairs[mask][t] for t in range(max_bits + 1)] for mask in cut]
        cost, chosen = thresholds(costs, max_bits - m + 1)
        plans.append((cost, cut, chosen))
    _, cut, chosen = min(plans)
    return [mask & ~sum(1 << b for b in left_out)
            for mask, t in zip(cut, chosen) if t >= 0
            for left_out in itertools.combinations([b for b in range(BITS) if mask >> b & 1], t)]


def _joined(prints: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all of ``prints`` that are connected: at most one fewer than there are."""
    links = []
    while len(prints):
        reached, prints = [prints[0]], prints[1:]
        while reached and len(prints):
            here = reached.pop()
            near = np.bitwise_count(prints ^ here) <= max_bits
            if near.any():
                found = prints[near]
                links.append((np.full(len(found), here), found))
                reached.extend(found)
                prints = prints[~near]
    return links


def _verified(probe: np.ndarray, value: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among rows that share probe and value; equal ones are adjacent."""
    starts = np.flatnonzero(np.append(True, (probe[1:] != probe[:-1]) | (value[1:] != value[:-1])))
    sizes = np.diff(np.append(starts, len(prints)))
    links = [link for start, size in zip(starts[sizes > _SMALL], sizes[sizes > _SMALL])
             for link in _joined(prints[start:start + size], max_bits)]
    left = np.repeat(np.where(sizes <= _SMALL, starts + sizes, 0), sizes)  # where each row's small group ends
    at = np.arange(len(prints))
    for step in range(1, _SMALL):
        at = at[at + step < left[at]]
        if not len(at):
            break
        a, b = prints[at], prints[at + step]
        near = np.bitwise_count(a ^ b) <= max_bits
        links.append((a[near], b[near]))
    none = np.zeros(0, np.uint64)
    return tuple(np.concatenate([none, *(link[i] for link in links)]) for i in (0, 1))


def _links(probes: DataFrame, max_bits: int) -> DataFrame:
    """Links (``src``, ``dst``) that connect the fingerprints sharing a ``probe`` and ``value``, ``CROWD`` at most."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def verified(rows: list[np.ndarray]) -> pa.RecordBatch:
            links = _verified(*rows[:2], rows[2].view(np.uint64), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in links], names=["src", "dst"])

        held = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            held = [np.concatenate([old, batch.column(i).to_numpy()]) for i, old in enumerate(held)]
            if len(held[0]):
                # The last value may go on in the next batch.
                last = int(np.argmax((held[0] == held[0][-1]) & (held[1] == held[1][-1])))
                yield verified([x[:last] for x in held])
                held = [x[last:] for x in held]
        yield verified(held)

    dealt = probes.select("probe", "value", "fingerprint").repartition("probe", "value").sortWithinPartitions("probe", "value")
    return dealt.mapInArrow(each, "src long, dst long")


def _probes(prints: DataFrame, masks: Masks) -> DataFrame:
    """One row for each fingerprint and mask, with the bits that the mask keeps; only values that several share."""
    signed = [mask - (1 << BITS) if mask >> BITS - 1 else mask for mask in masks]
    entries = F.array(*[F.struct(F.lit(i).cast("long").alias("probe"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("value"))
                        for i, mask in enumerate(signed)])
    probes = prints.select("fingerprint", F.inline(entries))
    return probes.withColumn("sharing", F.count("*").over(Window.partitionBy("probe", "value"))).where("sharing > 1")


def _finer(crowded: DataFrame, masks: Masks, max_bits: int) -> DataFrame:
    """Probes that keep, besides the bits of the crowded probe, all but ``max_bits`` blocks of four bits.

    Linked fingerprints share one of these, and at most 2**(4 * max_bits) can.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probe, _, prints = (batch.column(i).to_numpy() for i in range(3))
            for p in np.unique(probe):
                some = prints[probe == p]
                others = [b for b in range(BITS) if not masks[p] >> b & 1]
                blocks = [sum(1 << b for b in others[i:i + 4]) for i in range(0, len(others), 4)]
                for i, left_out in enumerate(itertools.combinations(blocks, min(max_bits, len(blocks)))):
                    value = some.view(np.uint64) & np.uint64((1 << BITS) - 1 - sum(left_out))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(some), int(p) << 32 | i)), pa.array(value.view(np.int64)), pa.array(some)],
                        names=["probe", "value", "fingerprint"])

    return crowded.select("probe", "value", "fingerprint").mapInArrow(each, "probe long, value long, fingerprint long")


def near_duplicate_groups(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Add ``component_id`` to rows with ``doc_id`` and ``fingerprint``: the smallest ``doc_id`` reachable by links.

    Rows with one fingerprint count once in the search, however many they
    are.  A null ``doc_id`` is in a group like any other but does not name it
    unless all are null.
    """
    prints = prints.drop("component_id")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprints")
    masks = probe_masks(classes, max_bits)
    if not masks:
        return prints.join(classes.withColumnRenamed("first", "component_id"), "fingerprint")
    probes = stored(_probes(classes, masks), "probes")
    links = _links(probes.where(F.col("sharing") <= CROWD), max_bits).unionByName(
        _links(_finer(probes.where(F.col("sharing") > CROWD), masks, max_bits), max_bits))
    links = stored(links, "links")
    linked = links.select(F.col("src").alias("id")).unionByName(links.select(F.col("dst").alias("id"))).distinct()
    groups = connected_components(linked, links)
    member = classes.join(groups, classes.fingerprint == groups.id).select("fingerprint", "first", "component")
    names = member.groupBy("component").agg(F.min("first").alias("name"))
    named = member.join(names, "component").select("fingerprint", "name")
    labels = classes.join(named, "fingerprint", "left").select("fingerprint", F.coalesce("name", "first").alias("component_id"))
    # Stored, so that the join can split the fingerprint of a text with very many copies over several tasks.
    return prints.join(stored(labels, "fingerprint-groups"), "fingerprint")


def documents_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    prints = stored(fingerprints(load_table(spark, data_dir, "documents")), "document-fingerprints")
    return near_duplicate_groups(prints).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
