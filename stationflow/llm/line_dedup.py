"""Removing lines that many documents share, with levelled sorted runs of line hashes.

The lines seen so far live in runs: tables of distinct line hashes, each
sorted and bucketed by hash.  A new batch merge-anti-joins the runs to find
the lines it is the first to hold, then adds its own lines as another run.
When a level has collected ``FAN_IN`` runs they are merged into one run of the
next level, so a line is rewritten only log(batches) times and a batch meets
few runs.  Bucketing spares the runs from being shuffled again for each batch.

Batches are fed from the largest document ids down.  The first batch to hold
a line therefore contains the line's last document, the one that keeps it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.session import discard, fresh_name, scratch_path, stored
from stationflow.sources.tables import load_table

MIN_CHARS = 20
MIN_DOCUMENTS = 3
BATCHES = 4
FAN_IN = 4
SPACE = " \t\n\x0b\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_KEY = ["h1", "h2"]


def line_key(line: Column) -> Column:
    """What makes two lines equal: no ASCII white space at the ends, A-Z in lower case."""
    bare = F.btrim(line, F.lit(SPACE))
    # lower() would also change letters outside A-Z; in ASCII text there are none.
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(F.translate(bare, _UPPER, _UPPER.lower()))


class LineRuns:
    """Sorted runs of line hashes with the number of documents that hold each line.

    All runs have as many buckets as the session has shuffle partitions now.
    """

    def __init__(self, spark: SparkSession, fan_in: int = FAN_IN) -> None:
        self._spark = spark
        self._buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._fan_in = fan_in
        self._levels: list[list[str]] = []
        # Every table written so far, and where.
        self._tables: dict[str, str] = {}

    def _write(self, lines: DataFrame) -> str:
        name = fresh_name("line_run")
        self._tables[name] = scratch_path(self._spark, name)
        # In the shared folder: the session's warehouse may be one that only this machine sees.
        (lines.repartition(self._buckets, *_KEY).write.format("parquet").option("path", self._tables[name])
         .bucketBy(self._buckets, *_KEY).sortBy(*_KEY).saveAsTable(name))
        return name

    def not_held(self, lines: DataFrame) -> DataFrame:
        """The rows of ``lines`` whose hash is in no run."""
        for level in self._levels:
            for name in level:
                lines = lines.join(self._spark.table(name), _KEY, "left_anti")
        return lines

    def add(self, lines: DataFrame) -> None:
        """Add a batch's lines: ``h1``, ``h2`` and ``documents``, one row for each hash."""
        new, level = self._write(lines), 0
        while True:
            if level == len(self._levels):
                self._levels.append([])
            self._levels[level].append(new)
            if len(self._levels[level]) < self._fan_in:
                return
            merged, self._levels[level] = self._levels[level], []
            new = self._write(self._total(merged))
            self._drop(merged)
            level += 1

    def _drop(self, names: list[str]) -> None:
        for name in names:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")
            discard(self._spark, self._tables.pop(name))

    def _total(self, names: list[str]) -> DataFrame:
        rows = self._spark.table(names[0])
        for name in names[1:]:
            rows = rows.unionByName(self._spark.table(name))
        return rows.groupBy(*_KEY).agg(F.sum("documents").alias("documents"))

    def held(self) -> DataFrame:
        """Every hash in the runs with the number of documents that hold it."""
        return self._total([name for level in self._levels for name in level])

    def close(self) -> None:
        """Drop all tables written so far."""
        self._drop(list(self._tables))
        self._levels = []


def _repeated_lines(documents: DataFrame, batches: int, min_chars: int, min_documents: int) -> DataFrame:
    """Positions of the lines to drop for each document key (``__doc``, ``__text``)."""
    spark = documents.sparkSession
    lines = documents.select("__doc", "__text", F.posexplode(F.split("text", "\n")).alias("position", "line"))
    keyed = lines.select("__doc", "__text", "position", line_key(F.col("line")).alias("key")).where(F.length("key") >= min_chars)
    cuts = documents.select(F.percentile_approx("__doc", [i / batches for i in range(batches - 1, 0, -1)], 1_000)).first()[0] or []
    batch = F.lit(0)
    for cut in cuts:
        batch = batch + (F.col("__doc") < cut).cast("int")
    # Two hashes make 128 bits: with 64, some of 10**12 lines would collide.
    hashed = stored(keyed.select("__doc", "__text", "position", F.xxhash64("key").alias("h1"),
                                 F.xxhash64(F.lit(1), "key").alias("h2"), batch.alias("batch")), "lines")
    runs, holders = LineRuns(spark), None
    try:
        for number in range(len(cuts) + 1):
            # One row for each document first, so that a very common line is spread over all tasks.
            own = (hashed.where(F.col("batch") == number).select(*_KEY, "__doc").distinct().groupBy(*_KEY)
                   .agg(F.count("*").alias("documents"), F.max("__doc").alias("holder")))
            own = stored(own, "batch-lines")
            first = runs.not_held(own).select(*_KEY, "holder")
            first = stored(first, "holders")
            holders = first if holders is None else holders.unionByName(first)
            runs.add(own.drop("holder"))
        repeated = stored(runs.held().where(F.col("documents") >= min_documents).join(holders, _KEY), "repeated-lines")
    finally:
        runs.close()
    return (hashed.join(repeated, _KEY).where(F.col("__doc") != F.col("holder"))
            .groupBy("__doc", "__text").agg(F.array_sort(F.collect_set("position")).alias("__dropped")))


def drop_repeated_lines(documents: DataFrame, batches: int = BATCHES, min_chars: int = MIN_CHARS,
                        min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Drop lines that at least ``min_documents`` documents hold, except in the largest ``doc_id``.

    ``documents`` has an integer ``doc_id`` and ``text``.  Lines count as
    equal by ``line_key``; those with keys under ``min_chars`` characters stay.
    Rows and columns stay as they are but for ``text``, the remaining lines,
    and two added columns: ``n_lines`` before dropping and ``n_dropped``
    (input columns of these names are replaced).  A null text counts as one
    empty line and becomes empty.  A null ``doc_id`` counts as one document
    below all others; rows that share a ``doc_id`` are one document.
    """
    kept_columns = [c for c in documents.columns if c not in ("n_lines", "n_dropped")]
    documents = documents.select(*kept_columns).withColumn("text", F.coalesce("text", F.lit(""))).withColumns({
        "__doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))), "__text": F.xxhash64("text")})
    dropped = _repeated_lines(documents, batches, min_chars, min_documents)
    lines, gone = F.split("text", "\n"), F.col("__dropped")
    # The stretches between dropped lines.
    stretches = F.zip_with(F.concat(F.array(F.lit(0)), F.transform(gone, lambda p: p + 1)),
                           F.concat(gone, F.array(F.size(lines))),
                           lambda start, end: F.slice(lines, start + 1, end - start))
    return documents.join(dropped, ["__doc", "__text"], "left").select(
        *(F.when(gone.isNull(), F.col("text")).otherwise(F.array_join(F.flatten(stretches), "\n")).alias("text")
          if c == "text" else F.col(c) for c in kept_columns),
        F.size(lines).cast("long").alias("n_lines"),
        F.when(gone.isNull(), 0).otherwise(F.size(gone)).cast("long").alias("n_dropped"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts of every document and a digest of the text left after dropping shared lines."""
    documents = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(documents).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
