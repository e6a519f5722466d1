"""Near-duplicate embeddings by NN-descent.

A graph of each vector's most similar neighbours starts from comparisons
along random projections.  Rounds of NN-descent refine it: the neighbours of a
vector are compared with each other, since neighbours of neighbours are likely
neighbours.  A list whose worst entry is still similar enough for a link is
saturated and gets longer.  Every round is audited: a sample of vectors is
compared with all others, and the search ends once the graph has what that finds.

Vectors whose lists get very long leave the graph.  They are compared with all
others, block by block, and their links are counted rather than listed.  The
same is done with all vectors if the graph never passes its audit.

Crowds of near copies are condensed first.  Vectors within half the linking
angle of a common centre are all linked to each other, so a crowd enters the
graph as one node, and its links are counted rather than listed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.operators.graph import connected_components
from stationflow.session import stored
from stationflow.sources.tables import load_table

THRESHOLD = 0.95
NEIGHBOURS = 10
PROJECTIONS = 4
RECALL = 0.99
MAX_ROUNDS = 8
AUDITED = 400
MIN_CROWD = 4
# A node with more neighbours than this that may be linked is compared with all others.
LONGEST = 500
_CODE_BITS = 24
_TOGETHER = 1024
# Nodes that one job compares with all others: few enough for each task to hold.
_COMPARED = 8192
# Rounding cannot turn a pair near the limit into a sure link or a sure miss.
_SLACK = 1e-6


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of doubles from a binary column of equally long vectors."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _angle(cosine: np.ndarray | float) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


def unit_vectors(embeddings: DataFrame, vector: str = "embedding") -> DataFrame:
    """``row`` (a number of its own), ``vec_id`` and ``unit``: the direction in doubles.

    ``unit`` is null for vectors without a direction: null, zero, or with null
    or non-finite components.
    """
    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = []
            for values in batch.column("vector").to_pylist():
                unit = None
                if values and None not in values:
                    x = np.array(values, np.float64)
                    largest = np.abs(x).max()
                    if np.isfinite(largest) and largest > 0:
                        x /= largest
                        unit = (x / np.sqrt(x @ x)).tobytes()
                units.append(unit)
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("vec_id"), pa.array(units, pa.binary())], names=["row", "vec_id", "unit"])

    rows = embeddings.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"), F.col(vector).alias("vector"))
    return stored(rows.mapInArrow(scale, "row long, vec_id long, unit binary"), "unit-vectors")


def _linkable(cosine: np.ndarray, radius: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of different nodes some of whose vectors may be linked."""
    limit = _angle(threshold) + _SLACK
    a, b = np.nonzero(cosine >= np.cos(min(np.pi, limit + 2 * radius.max(initial=0))))
    near = (a != b) & (_angle(cosine[a, b]) <= limit + radius[a] + radius[b])
    return a[near], b[near]


def _along_projection(vectors: DataFrame, seed: int, each: Callable[[np.ndarray, np.ndarray, np.ndarray], pa.RecordBatch], schema: str) -> DataFrame:
    """``each`` (row numbers, vectors, radii) applied to stretches of the table sorted by the signs of random projections."""
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _matrix(batch.column("unit"))
            planes = np.random.default_rng(seed).standard_normal((units.shape[1], _CODE_BITS)) if len(units) else np.zeros((0, _CODE_BITS))
            codes = (units @ planes > 0) @ (1 << np.arange(_CODE_BITS)) if len(units) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.int64())], names=["row", "unit", "radius", "code"])

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _TOGETHER):
                part = batch.slice(start, _TOGETHER)
                yield each(part.column("row").to_numpy(), _matrix(part.column("unit")), part.column("radius").to_numpy())

    coded = vectors.select("row", "unit", "radius").mapInArrow(code, "row long, unit binary, radius double, code long")
    # The row number splits a code that very many vectors share.
    return coded.repartitionByRange("code", "row").sortWithinPartitions("code", "row").select("row", "unit", "radius").mapInArrow(stretches, schema)


def _crowds(nodes: DataFrame, threshold: float, seed: int) -> DataFrame:
    """Nodes put together where all of their vectors are within half the linking angle of a common centre.

    For each ``row``: its ``node`` (the lowest row of its crowd, or itself),
    that node's ``centre`` and ``radius`` (angle), and whether it is in a new ``crowd``.
    """
    half = _angle(threshold) / 2 - _SLACK

    def gather(rows: np.ndarray, units: np.ndarray, radii: np.ndarray) -> pa.RecordBatch:
        node, centre, radius, crowd = rows.copy(), units.copy(), radii.copy(), np.zeros(len(rows), bool)
        if len(rows):
            close = units @ units.T >= np.cos(1.4 * half)
            free = close.sum(1) >= MIN_CROWD
            for i in np.argsort(-close.sum(1), kind="stable"):
                if not free[i]:
                    continue
                members = np.flatnonzero(close[i] & free)
                middle = units[members].sum(0)
                middle /= np.linalg.norm(middle)
                angles = _angle(units[members] @ middle) + radii[members]
                members, angles = members[angles <= half], angles[angles <= half]
                free[i] = False
                if len(members) >= MIN_CROWD:
                    free[members], crowd[members] = False, True
                    node[members], centre[members], radius[members] = rows[members].min(), middle, angles.max() + _SLACK
        return pa.RecordBatch.from_arrays([pa.array(rows), pa.array(node), _binary(centre), pa.array(radius), pa.array(crowd)],
                                          names=["row", "node", "centre", "radius", "crowd"])

    return _along_projection(nodes, seed, gather, "row long, node long, centre binary, radius double, crowd boolean")


def condense(vectors: DataFrame, threshold: float) -> DataFrame:
    """``row``, ``node`` (the lowest row of its crowd, or itself), ``centre`` and ``radius`` (angle) of each vector.

    A task sees only a stretch of a large crowd.  So crowds are put together
    in turn until none can be: all copies of a vector end in a few.
    """
    members = stored(_crowds(vectors.withColumn("radius", F.lit(0.0)), threshold, 0), "crowds")
    seed = 0
    while True:
        seed += 1
        crowds = members.where("crowd").groupBy(F.col("node").alias("row")).agg(F.first("centre").alias("unit"), F.first("radius").alias("radius"))
        larger = stored(_crowds(crowds, threshold, seed).where("crowd"), "larger-crowds")
        if larger.isEmpty():
            return members.drop("crowd")
        new = larger.select(F.col("row").alias("node"), F.struct("node", "centre", "radius").alias("new"))
        members = stored(members.join(new, "node", "left").select(
            "row", *(F.coalesce(f"new.{c}", c).alias(c) for c in ("node", "centre", "radius")), "crowd"), "crowds")


@dataclass
class _Graph:
    """Neighbour lists: rows (``a``, ``b``, ``cosine``), the most similar ``k`` for each ``a``, more where saturated."""

    nodes: DataFrame
    threshold: float
    edges: DataFrame | None = None
    # ``row`` of the nodes that left because their lists got too long.
    left: DataFrame | None = None

    def linkable(self, edges: DataFrame) -> DataFrame:
        """The edges between nodes some of whose vectors may be linked, with both radii."""
        a = self.nodes.select(F.col("row").alias("a"), F.col("radius").alias("radius_a"))
        b = self.nodes.select(F.col("row").alias("b"), F.col("radius").alias("radius_b"))
        reach = F.acos(F.lit(self.threshold)) + F.col("radius_a") + F.col("radius_b") + _SLACK
        return edges.join(a, "a").join(b, "b").where(F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "cosine"))) <= reach)

    def merge(self, found: DataFrame, k: int) -> None:
        """Keep the best ``k`` of old and new neighbours, and in saturated lists all that may be linked."""
        both = found if self.edges is None else self.edges.unionByName(found)
        # Stored, because it is read twice below.
        best = stored(both.groupBy("a", "b").agg(F.max("cosine").alias("cosine")), "candidates")
        ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("a").orderBy(F.desc("cosine"), "b")))
        # No crowd is wider than half the linking angle, so two reach at most twice that angle.
        widest = float(np.cos(min(np.pi, 2 * _angle(self.threshold))))
        longer = self.linkable(ranked.where((F.col("rank") > k) & (F.col("cosine") >= widest)))
        kept = ranked.where(F.col("rank") <= k).select("a", "b", "cosine").unionByName(longer.select("a", "b", "cosine"))
        self.edges = stored(kept, "neighbours")
        self.leave(stored(self.edges.groupBy("a").agg(F.count("*").alias("n")).where(F.col("n") > LONGEST).select(F.col("a").alias("row")), "long-lists"))

    def leave(self, rows: DataFrame) -> None:
        """Take nodes and their edges out of the graph."""
        if rows.isEmpty():
            return
        self.left = rows if self.left is None else self.left.unionByName(rows)
        self.nodes = stored(self.nodes.join(rows, "row", "left_anti"), "nodes")
        self.edges = stored(self.inside(self.edges), "neighbours")

    def inside(self, pairs: DataFrame) -> DataFrame:
        """The pairs ``a``, ``b`` of which both are still in the graph."""
        return pairs.join(self.nodes.select(F.col("row").alias("a")), "a", "left_semi").join(self.nodes.select(F.col("row").alias("b")), "b", "left_semi")

    def descend(self) -> DataFrame:
        """Pairs of neighbours of one node that may be linked, or are better than what one of the two has.

        Long neighbourhoods are compared in slices.  Each is in an order of
        its own, so that two vectors apart in one are together in others.
        """
        threshold = self.threshold
        worst = self.edges.groupBy("a").agg(F.min("cosine").alias("worst")).withColumnRenamed("a", "who")
        around = self.edges.select(F.col("a").alias("at"), F.col("b").alias("who")).unionByName(
            self.edges.select(F.col("b").alias("at"), F.col("a").alias("who"))).distinct()
        vectors = self.nodes.select(F.col("row").alias("who"), "unit", "radius").join(worst, "who", "left")
        dealt = around.join(vectors, "who").repartition("at").sortWithinPartitions("at", F.xxhash64("at", "who"))

        def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at, who = batch.column("at").to_numpy(), batch.column("who").to_numpy()
                radius = batch.column("radius").to_numpy()
                units, worst = _matrix(batch.column("unit")).astype(np.float32), batch.column("worst").to_numpy(zero_copy_only=False)
                worst = np.where(np.isnan(worst), -1, worst)
                starts = np.flatnonzero(np.append(True, at[1:] != at[:-1])) if len(at) else []
                found = []
                for start, end in zip(starts, [*starts[1:], len(at)]):
                    for low in range(start, end, _TOGETHER):
                        high = min(end, low + _TOGETHER)
                        if high - low < 2:
                            continue
                        cosine = units[low:high] @ units[low:high].T
                        i, j = _linkable(cosine, radius[low:high], threshold)
                        found.append((who[low:high][i], who[low:high][j], cosine[i, j].astype(np.float64)))
                        np.fill_diagonal(cosine, -2)
                        for _ in range(2):
                            best = cosine.argmax(1)
                            value = cosine[np.arange(high - low), best]
                            better = value > worst[low:high] + 1e-6
                            found.append((who[low:high][better], who[low:high][best[better]], value[better].astype(np.float64)))
                            cosine[np.arange(high - low), best] = -2
                columns = [np.concatenate([np.zeros(0, kind), *(f[i] for f in found)]) for i, kind in enumerate((np.int64, np.int64, np.float64))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["a", "b", "cosine"])

        return dealt.select("at", "who", "unit", "radius", "worst").mapInArrow(join, "a long, b long, cosine double")


def _first_neighbours(nodes: DataFrame, threshold: float, k: int, seed: int) -> DataFrame:
    def nearest(rows: np.ndarray, units: np.ndarray, radius: np.ndarray) -> pa.RecordBatch:
        n = min(k, len(rows) - 1)
        if n < 1:
            columns = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        else:
            cosine = units @ units.T
            i, j = _linkable(cosine, radius, threshold)
            linked = cosine[i, j]
            np.fill_diagonal(cosine, -2)
            best = np.argpartition(-cosine, n - 1, axis=1)[:, :n]
            columns = [np.append(np.repeat(rows, n), rows[i]), np.append(rows[best], rows[j]), np.append(np.take_along_axis(cosine, best, 1), linked)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["a", "b", "cosine"])

    return _along_projection(nodes, seed, nearest, "a long, b long, cosine double")


def _audit(nodes: DataFrame, linked: DataFrame, threshold: float) -> DataFrame:
    """True links of some nodes, from comparing them with every node.

    Where links are rare, few of any ``AUDITED`` nodes have one.  So as many
    more are taken from ``linked``, the nodes that have one already: they show
    whether the others were found too.
    """
    some = [rows.select("row", "unit").orderBy(F.xxhash64("row")).limit(AUDITED) for rows in (nodes, nodes.join(linked, "row", "left_semi"))]
    sample = some[0].unionByName(some[1]).dropDuplicates(["row"]).collect()
    if not sample:
        return nodes.select(F.col("row").alias("a"), F.col("row").alias("b")).limit(0)
    rows = np.array([r["row"] for r in sample])
    units = np.array([np.frombuffer(r["unit"], np.float64) for r in sample])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _TOGETHER):
                part = batch.slice(start, _TOGETHER)
                i, j = np.nonzero(units @ _matrix(part.column("unit")).T >= threshold)
                a, b = rows[i], part.column("row").to_numpy()[j]
                yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], names=["a", "b"])

    return stored(nodes.select("row", "unit").mapInArrow(compare, "a long, b long"), "audit")


def _compare_with_all(some: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Everything that links the nodes ``some`` (``row``) with any node, in rows of three kinds.

    ``a`` and ``n``: so many links of ``a`` between single vectors.  ``a``, ``b``
    and ``cosine``: a pair with a crowd that may hold linked vectors.  ``a`` and
    ``b`` alone: in one component.
    """
    marked = stored(nodes.select("row", "unit", "radius").join(some.withColumn("chosen", F.lit(True)), "row", "left").fillna(False, "chosen"), "marked-nodes")
    chosen = marked.where("chosen")
    jobs = -(-chosen.count() // _COMPARED)
    schema = "a long, b long, cosine double, n long"
    found = marked.sparkSession.createDataFrame([], schema)
    for job in range(jobs):
        block = chosen.where(F.pmod(F.xxhash64("row"), F.lit(jobs)) == job).select("row", "unit", "radius").toArrow()
        if block.num_rows:
            compare = _comparison(block.column("row").to_numpy(), _matrix(block.column("unit")), block.column("radius").to_numpy(), threshold)
            found = found.unionByName(stored(marked.mapInArrow(compare, schema), "compared"))
    return found


def _comparison(rows: np.ndarray, units: np.ndarray, radii: np.ndarray, threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The task that compares the given nodes with its part of the table."""
    limit = float(_angle(threshold)) + _SLACK

    def result(a: np.ndarray, b: np.ndarray | None = None, cosine: np.ndarray | None = None, n: np.ndarray | None = None) -> pa.RecordBatch:
        columns = [pa.nulls(len(a), kind) if x is None else pa.array(x, kind)
                   for x, kind in ((a, pa.int64()), (b, pa.int64()), (cosine, pa.float64()), (n, pa.int64()))]
        return pa.RecordBatch.from_arrays(columns, names=["a", "b", "cosine", "n"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, component = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for batch in batches:
            for start in range(0, batch.num_rows, _TOGETHER):
                part = batch.slice(start, _TOGETHER)
                others, radius = part.column("row").to_numpy(), part.column("radius").to_numpy()
                cosine = _matrix(part.column("unit")) @ units.T
                _, i, j = np.intersect1d(others, rows, return_indices=True)
                cosine[i, j] = -2
                single = (radius == 0)[:, None] & (radii == 0)
                linked = single & (cosine >= threshold)
                links += linked.sum(0)
                # The chosen nodes get their counts from the job that holds them.
                theirs = linked.sum(1)
                listed = (theirs > 0) & ~part.column("chosen").to_numpy(zero_copy_only=False)
                yield result(others[listed], n=theirs[listed])
                linking = np.flatnonzero(theirs)
                yield result(others[linking], rows[linked[linking].argmax(1)])
                for i in linking:
                    met = component[linked[i]]
                    if met.min() < met.max():
                        component[np.isin(component, met)] = met.min()
                i, j = np.nonzero(~single & (cosine >= np.cos(min(np.pi, limit + radius.max() + radii.max()))))
                near = _angle(cosine[i, j]) <= limit + radius[i] + radii[j]
                yield result(others[i[near]], rows[j[near]], cosine[i[near], j[near]])
        yield result(rows[links > 0], n=links[links > 0])
        joined = component != np.arange(len(rows))
        yield result(rows[joined], rows[component[joined]])

    return compare


def neighbour_graph(nodes: DataFrame, threshold: float, k: int = NEIGHBOURS, recall: float = RECALL) -> tuple[DataFrame, DataFrame]:
    """Edges between nodes that may hold linked vectors, and what was counted instead.

    Edges have ``a``, ``b``, ``cosine`` and both radii, and go in both
    directions.  The second table has ``a`` and ``n`` (links that no edge
    stands for), or ``a`` and ``b`` (in one component).
    """
    graph = _Graph(nodes, threshold)
    found = _first_neighbours(nodes, threshold, k, 1)
    for seed in range(2, PROJECTIONS + 1):
        found = found.unionByName(_first_neighbours(nodes, threshold, k, seed))
    graph.merge(found, k)
    truth = _audit(nodes, graph.edges.where(F.col("cosine") >= threshold).select(F.col("a").alias("row")), threshold)
    links, passed = -1, False
    for number in range(MAX_ROUNDS):
        # A round of descent, with one more projection so that separate parts of the graph can meet.
        graph.merge(graph.descend().unionByName(_first_neighbours(graph.nodes, threshold, k, PROJECTIONS + 1 + number)), k)
        before, links = links, graph.edges.where(F.col("cosine") >= threshold).count()
        known = graph.edges.select("a", "b").unionByName(graph.edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
        expected = graph.inside(truth)
        passed = expected.join(known, ["a", "b"], "left_semi").count() >= recall * expected.count()
        if passed and links <= before * 1.001:
            break
    if not passed:
        graph.leave(graph.nodes.select("row"))
    edges = graph.edges
    counted = nodes.sparkSession.createDataFrame([], "a long, b long, n long")
    if graph.left is not None:
        compared = _compare_with_all(graph.left, nodes, threshold)
        edges = edges.unionByName(compared.where(F.col("cosine").isNotNull()).select("a", "b", "cosine"))
        counted = compared.where(F.col("cosine").isNull()).select("a", "b", "n")
    edges = _Graph(nodes, threshold).linkable(edges)
    swapped = edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine", F.col("radius_b").alias("radius_a"), F.col("radius_a").alias("radius_b"))
    return edges.select(*swapped.columns).unionByName(swapped).dropDuplicates(["a", "b"]), counted


def _cosines(pairs: DataFrame) -> DataFrame:
    """Replace the vectors ``x`` and ``y`` by their ``cosine`` in double precision."""
    kept = [c for c in pairs.columns if c not in ("x", "y")]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosine = np.einsum("ij,ij->i", _matrix(batch.column("x")), _matrix(batch.column("y"))) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(cosine)], names=[*kept, "cosine"])

    return pairs.mapInArrow(multiply, pairs.select(*kept, F.lit(0.0).alias("cosine")).schema)


def _labelled(usable: DataFrame, threshold: float) -> DataFrame:
    """``row``, ``n_links`` and ``component`` of vectors of one length."""
    members = stored(condense(usable, threshold).join(usable.select("row", "unit"), "row"), "crowds")
    nodes = stored(members.groupBy("node").agg(F.first("centre").alias("unit"), F.max("radius").alias("radius"), F.count("*").alias("size"))
                   .withColumnRenamed("node", "row"), "nodes")
    edges, counted = neighbour_graph(nodes, threshold)
    edges = stored(edges, "node-links")

    # Each vector against the crowds near its own: all of a crowd is linked, or none, or its vectors decide.
    limit = float(_angle(threshold))
    near = (members.select("row", F.col("node").alias("a"), F.col("unit").alias("x")).join(edges.select("a", "b", "radius_b"), "a")
            .join(nodes.select(F.col("row").alias("b"), F.col("unit").alias("y"), "size"), "b"))
    angled = stored(_cosines(near).withColumn("angle", F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "cosine")))), "vector-links")
    single = F.col("radius_b") == 0
    whole = angled.where(F.when(single, F.col("cosine") >= threshold).otherwise(F.col("angle") + F.col("radius_b") + _SLACK <= limit))
    unsure = angled.where(~single & (F.col("angle") + F.col("radius_b") + _SLACK > limit) & (F.col("angle") - F.col("radius_b") - _SLACK <= limit))
    pairs = (unsure.select("row", "a", "b").join(usable.select("row", F.col("unit").alias("x")), "row")
             .join(members.select(F.col("node").alias("b"), F.col("unit").alias("y")), "b"))
    part = _cosines(pairs).where(F.col("cosine") >= threshold).groupBy("row", "a", "b").agg(F.count("*").alias("size"))
    linked = stored(whole.select("row", "a", "b", "size").unionByName(part), "links")

    own = members.join(nodes.select(F.col("row").alias("node"), F.col("size").alias("own")), "node").select("row", "node", "own")
    # Only single vectors have links that were counted, and these are nodes under their own row.
    sizes = linked.select("row", "size").unionByName(counted.where(F.col("n").isNotNull()).select(F.col("a").alias("row"), F.col("n").alias("size")))
    counts = sizes.groupBy("row").agg(F.sum("size").alias("others"))
    ties = linked.select("a", "b").unionByName(counted.where(F.col("b").isNotNull()).select("a", "b"))
    groups = connected_components(nodes.select(F.col("row").alias("id")), ties.select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct())
    return (own.join(counts, "row", "left").join(groups, own.node == groups.id)
            .select("row", (F.col("own") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), "component"))


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = THRESHOLD, vector: str = "embedding") -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Two vectors are linked if they have the same length and a cosine of at
    least ``threshold``.  ``component_id`` is the smallest ``vec_id`` reachable
    by links, and the vector with that id is the one kept.  Vectors without a
    direction link with nothing.  Rows with one ``vec_id`` are vectors of their own.
    """
    vectors = unit_vectors(embeddings, vector)
    size = F.length("unit")
    sizes = vectors.where(F.col("unit").isNotNull()).groupBy(size.alias("size")).agg(F.count("*").alias("n")).where("n > 1").orderBy("size").collect()
    labelled = vectors.sparkSession.createDataFrame([], "row long, n_links long, component long")
    for r in sizes:
        labelled = labelled.unionByName(_labelled(vectors.where(size == r["size"]), threshold))
    rows = stored(vectors.select("row", "vec_id").join(labelled, "row", "left"), "labelled-vectors")
    names = rows.groupBy("component").agg(F.min("vec_id").alias("name")).where(F.col("component").isNotNull())
    component = F.coalesce("name", "vec_id")
    return rows.join(names, "component", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def embeddings_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings at a cosine of 0.95."""
    return near_duplicate_vectors(load_table(spark, data_dir, "embeddings"))
