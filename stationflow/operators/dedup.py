"""Ordered deduplication: keep one whole row per key, chosen by an explicit order.

``dropDuplicates`` keeps an arbitrary row, so every dedup here ranks rows
with ``row_number`` over the key and keeps rank 1.  Spark plans this as a
partial ``WindowGroupLimit`` before the shuffle, so repeated keys are thinned
map-side and a hot key does not send all of its rows to one task.  Null key
parts fall into one group, as the window partitioning treats null as a value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Rows of ``df`` that come first in ``order`` within each key."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(window)).where(F.col(_RANK) == 1).drop(_RANK)


def keep_first_clustered(df: DataFrame, cluster: Sequence[str], keys: Sequence[str],
                         order: Sequence[Column | str]) -> DataFrame:
    """``keep_first`` for keys that determine ``cluster`` columns, one shuffle on ``cluster``.

    The rows are hash-partitioned on ``cluster`` (for instance station and
    day) and deduplicated inside those partitions, so a later window or
    aggregate on the same ``cluster`` columns needs no further shuffle.
    """
    window = Window.partitionBy(*cluster, *keys).orderBy(*order)
    return (df.repartition(*cluster)
            .withColumn(_RANK, F.row_number().over(window))
            .where(F.col(_RANK) == 1).drop(_RANK))
