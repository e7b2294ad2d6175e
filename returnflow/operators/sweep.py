"""Ordered sweeps per entity that stay balanced when one entity is huge.

A window partitioned by an entity puts all of that entity's rows in one task.
Here the rows are instead range-partitioned on (entity, order): a large
entity spans several partitions, each sorted and swept on its own, and the
value that must cross a partition boundary (the next row's key, or the last
value carried so far) comes from a per-partition summary, at most one row per
entity and partition, swept in partition order.

The partitioned rows are checkpointed once, so every later read (and any
recomputation after an executor loss) sees the same partitions.

``order`` holds plain columns, sorted ascending with NULLs first (Spark's
default, and the order struct comparison gives).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART = "_sweep_part"


def _ranged(df: DataFrame, entity: str, order: list[Column], partitions: int | None) -> DataFrame:
    """Range-partition and tag each row with its partition.

    The tagged rows are checkpointed (to the shared checkpoint folder) before
    use: the sweep reads them twice, and range bounds sampled twice from
    input whose row order is not fixed (anything after a shuffle) could
    differ, giving the two reads different partitions.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged = df.repartitionByRange(n, F.col(entity), *order).withColumn(PART, F.spark_partition_id())
    return tagged.checkpoint(eager=True)


def next_in_order(df: DataFrame, entity: str, order: list[Column], value: Column, out: str,
                  partitions: int | None = None) -> DataFrame:
    """Add ``out``: ``value`` of the entity's next row in ``order`` (NULL for its last row)."""
    ranged = _ranged(df, entity, order, partitions)
    local = Window.partitionBy(PART, entity).orderBy(*order)
    ranged = ranged.withColumn("_next", F.lead(value).over(local)).withColumn(
        "_is_last", F.lead(F.lit(1)).over(local).isNull()
    )
    # Partitions hold consecutive rows, so at most one entity goes on in the next: that of its first row.
    first = F.min_by(F.struct(F.col(entity), value.alias("_following")), F.struct(F.col(entity), *order)).alias("_first")
    following = ranged.groupBy(PART).agg(first).select(PART, F.lead("_first").over(Window.orderBy(PART)).alias("_first"))
    joined = ranged.join(following.select(PART, f"_first.{entity}", "_first._following"), [PART, entity], "left")
    return joined.withColumn(
        out, F.when(F.col("_is_last"), F.col("_following")).otherwise(F.col("_next"))
    ).drop(PART, "_next", "_is_last", "_following")


def carry_forward(df: DataFrame, entity: str, order: list[Column], value: str, out: str,
                  partitions: int | None = None) -> DataFrame:
    """Add ``out``: the entity's last non-NULL ``value`` at or before each row in ``order``."""
    ranged = _ranged(df, entity, order, partitions)
    local = Window.partitionBy(PART, entity).orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                                          Window.currentRow)
    ranged = ranged.withColumn("_carried", F.last(value, ignorenulls=True).over(local))
    lasts = ranged.groupBy(PART, entity).agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.struct(*order))).alias("_last")
    )
    before = Window.partitionBy(entity).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    lasts = lasts.withColumn("_carried_in", F.last("_last", ignorenulls=True).over(before)).drop("_last")
    joined = ranged.join(lasts, [PART, entity], "left")
    return joined.withColumn(out, F.coalesce(F.col("_carried"), F.col("_carried_in"))).drop(
        PART, "_carried", "_carried_in"
    )
