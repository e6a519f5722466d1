"""Per-entity sequence operators that stay balanced when one entity is huge.

A plain ``lag`` over ``Window.partitionBy(entity)`` sends every row of an
entity to one task; a station that sends a third of all rows would then
serialise the job.  These operators split each entity's sequence into
slices (time buckets or blocks of delivery positions), work inside each
slice, and carry the boundary value across slices through a small table
with one row per entity and slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, entity: str, order: str, columns: Sequence[str], bucket: str = "bucket",
                  prefix: str = "prev_", backwards: bool = False, places: bool = False) -> DataFrame:
    """Add the previous row's ``order`` and ``columns`` within each entity.

    ``df`` must hold one row per (entity, order) with non-null ``order``
    values, and a ``bucket`` column that is a non-decreasing function of
    ``order`` (for instance the day of a timestamp).  The first row of an
    entity gets nulls.  When ``df`` is already hash-partitioned on
    (entity, bucket) and filtered to non-null entity and bucket, its shuffle
    is reused by both branches and the join only moves the small carry table.

    With ``backwards``, the rows are taken from last to first, so each gets the
    values of the next one.  With ``places``, the carry table also brings what
    tells a row's place among the rows of its entity: ``inside``, its place in
    its slice from 1, ``before``, the rows of earlier slices, and of the whole
    entity ``total``, its rows, and ``final``, its last ``order``.
    """
    carried = [order, *columns]
    direction = F.desc if backwards else F.asc
    in_bucket = Window.partitionBy(entity, bucket).orderBy(direction(order))
    staged = df
    for c in carried:
        staged = staged.withColumn(prefix + c, F.lag(c).over(in_bucket))
    staged = staged.withColumn("__is_last", F.lead(order).over(in_bucket).isNull())
    if places:
        staged = staged.withColumn("inside", F.row_number().over(in_bucket))

    # The last row of each slice, shifted to the next non-empty slice of the entity.
    across = Window.partitionBy(entity).orderBy(direction(bucket))
    found = [F.lag(c).over(across).alias("__carry_" + c) for c in carried]
    if places:
        # The last row's place in its slice is the size of the slice.
        earlier = across.rowsBetween(Window.unboundedPreceding, -1)
        whole = across.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        found += [F.coalesce(F.sum("inside").over(earlier), F.lit(0)).alias("before"),
                  F.sum("inside").over(whole).alias("total"), F.last(order).over(whole).alias("final")]
    carry = staged.where("__is_last").select(entity, bucket, *found)

    joined = (staged.drop("__is_last").join(carry, [entity, bucket], "left")
              .withColumn("__first_in_bucket", F.col(prefix + order).isNull()))
    joined = joined.withColumns({
        prefix + c: F.when(F.col("__first_in_bucket"), F.col("__carry_" + c)).otherwise(F.col(prefix + c))
        for c in carried
    })
    return joined.drop("__first_in_bucket", *["__carry_" + c for c in carried])


def max_before(df: DataFrame, entity: str, position: str, value: str,
               block_size: int = 1 << 20, out: str = "max_before") -> DataFrame:
    """Add the largest ``value`` among rows of the same entity with a smaller ``position``.

    Positions are cut into blocks of ``block_size`` consecutive positions, so
    no task holds more than one block of one entity however skewed the
    entities are.  Null values are ignored; rows with no earlier value get null.
    """
    blocked = df.withColumn("__block", F.floor(F.col(position) / F.lit(block_size)))
    in_block = (Window.partitionBy(entity, "__block").orderBy(position)
                .rowsBetween(Window.unboundedPreceding, -1))
    staged = blocked.withColumn("__in_block", F.max(value).over(in_block))

    block_max = blocked.groupBy(entity, "__block").agg(F.max(value).alias("__block_max"))
    earlier = Window.partitionBy(entity).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select(entity, "__block", F.max("__block_max").over(earlier).alias("__earlier"))

    joined = staged.join(prefix, [entity, "__block"], "left")
    return (joined.withColumn(out, F.greatest("__in_block", "__earlier"))
            .drop("__block", "__in_block", "__earlier"))
