"""Reproducible shuffle of a table into shards by a keyed permutation of row numbers.

Row numbers 0..n-1 go through a Feistel network, a bijection on the next
power of four; a result of n or more is encrypted again until it falls below
n ("cycle walking"), which makes it a bijection on 0..n-1.  Position p of the
shuffled order is shard ``p % shards``, slot ``p // shards``.  So shard sizes
differ by at most one row, slots have no gaps, and both the place of a row and
the row at a place can be computed without a lookup table.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators.numbering import with_row_numbers
from stationflow.sources.tables import load_table

ROUNDS = 6
SHARDS = 16
SEED = 20_250_301


def _scramble(x: np.ndarray, key: int) -> np.ndarray:
    """A 64-bit mixing function (the finaliser of splitmix64)."""
    x = x + np.uint64(key)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _feistel(x: np.ndarray, half: int, keys: Sequence[int], inverse: bool) -> np.ndarray:
    low = np.uint64((1 << half) - 1)
    shift = np.uint64(half)
    left, right = x >> shift, x & low
    if inverse:
        for key in reversed(keys):
            left, right = right ^ (_scramble(left, key) & low), left
    else:
        for key in keys:
            left, right = right, left ^ (_scramble(right, key) & low)
    return (left << shift) | right


def permute(numbers: np.ndarray, size: int, seed: int, inverse: bool = False) -> np.ndarray:
    """The keyed permutation of 0..size-1 applied to ``numbers``, or its inverse."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    keys = [int(k) for k in np.random.SeedSequence(seed).generate_state(ROUNDS, np.uint64)]
    out = np.asarray(numbers).astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        out[walking] = _feistel(out[walking], half, keys, inverse)
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def row_at(shard: int, slot: int, size: int, shards: int = SHARDS, seed: int = SEED) -> int:
    """Number of the row that sits at ``slot`` of ``shard`` in a table of ``size`` rows."""
    return int(permute(np.array([slot * shards + shard]), size, seed, inverse=True)[0])


def shard_rows(rows: DataFrame, order: Sequence[str], shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Add ``row_number``, ``shard`` (int) and ``slot`` (long) to every row.

    ``order`` fixes the row numbers, and with them the whole layout, however
    the input is partitioned; nulls sort first and equal rows are
    interchangeable.  An empty table stays empty.  Input columns named like an
    added one are replaced.
    """
    numbered = with_row_numbers(rows.drop("shard", "slot"), order)
    size = numbered.count()

    @F.pandas_udf("long")
    def position(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), size, seed))

    placed = numbered.withColumn("__position", position("row_number"))
    return placed.withColumns({
        "shard": F.pmod("__position", F.lit(shards)).cast("int"),
        "slot": F.floor(F.col("__position") / F.lit(shards)).cast("long"),
    }).drop("__position")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in a 16-shard shuffled corpus whose shards differ by at most one row.

    ``size`` is the text's UTF-8 bytes plus one; a null text counts as empty.
    Only these digests are moved, never the texts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    digests = load_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    return shard_rows(digests, ["doc_id", "text_hash"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
