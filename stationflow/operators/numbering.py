"""Gapless global row numbers without sorting everything in one task."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.session import stored

# monotonically_increasing_id() holds the partition above this many bits and the row below.
_ROW_BITS = 33


def with_row_numbers(rows: DataFrame, order: Sequence[str], out: str = "row_number") -> DataFrame:
    """Add ``out``: 0, 1, 2, ... over the whole table in the order of ``order``.

    Rows are dealt into ranges and sorted inside them.  One count per range
    (as many as there are shuffle partitions, whatever the data) gives each
    range its first number.  Rows equal in every ``order`` column get
    consecutive numbers in any order, and are spread by an extra salt, so a
    key that holds much of the table still fills many tasks.  An ``out``
    column in the input is replaced.
    """
    rows = rows.drop(out)
    salted = rows.withColumn("__salt", F.xxhash64(F.monotonically_increasing_id()))
    ranged = salted.repartitionByRange(*order, "__salt").sortWithinPartitions(*order, "__salt").drop("__salt")
    placed = stored(ranged.withColumn("__place", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("__place", _ROW_BITS)
    counts = {r["part"]: r["n"] for r in placed.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect()}
    # By range number, so that each row finds its range's first number in one step.
    starts = itertools.accumulate((counts.get(p, 0) for p in range(max(counts, default=0))), initial=0)
    start_of = F.array(*(F.lit(first).cast("long") for first in starts))
    within = F.col("__place").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return placed.withColumn(out, start_of[part.cast("int")] + within).drop("__place")
